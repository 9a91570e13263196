"""Streaming jobs over the live activity log and arriving raw log files.

Every job takes a ``root`` folder for its output and checkpoint; calling it
again with the same root resumes where the last run stopped.  Without a
root, a fresh folder below ``spark.checkpoint.dir`` is used.

The counts per minute and hour look up earlier records in storage.  In the
other jobs state grows with the distinct records seen, because late records
are accepted however late they are (no watermark can drop them).  Large state
belongs in the RocksDB state store, which :func:`use_rocksdb_state` selects
for queries started afterwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from starmart.functions.text import parse_user_id
from starmart.functions.time import epoch_ms_to_timestamp, start_time_of
from starmart.operators.constraints import REASONS, with_reasons
from starmart.operators.matching import PLAY_PAGE, match_songs
from starmart.plans.star import FACT_COLUMNS
from starmart.operators.identity import with_dense_identity
from starmart.session import fresh_folder
from starmart.sources.json_load import (Mapping, loadable, parse_outcome, persisted,
                                        problems_of, read_path_list)
from starmart.sources.tables import read_table, staged_songs_view
from starmart.spec import SONGPLAYS, STAGING_EVENTS
from starmart.streaming.sinks import (batch_rows, batch_versioned_writer, latest_versions,
                                      new_record_counter, parquet_stream, run_available)
from starmart.warehouse import list_names, read_small_text, write_small_text

INACTIVITY_GAP_MS = 30 * 60 * 1000


def use_rocksdb_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return (root or fresh_folder(spark, name)).rstrip("/")


def _log_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    return parquet_stream(spark, f"{source_dir.rstrip('/')}/listen_events.parquet", max_files)


def _dense_ids(root: str, name: str):
    """Give each micro-batch's rows the next dense id range, the same on a replay.

    The first free id after batch N is recorded under ``<root>/_ids/N``; batch
    N starts from the record of the newest earlier batch, so a replayed batch
    gets the same range and ids never repeat across batches.
    """
    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        done = [int(n) for n in list_names(spark, f"{root}/_ids") if n.isdigit() and int(n) < batch_id]
        start = int(read_small_text(spark, f"{root}/_ids/{max(done)}")) if done else 0
        rows, n = with_dense_identity(batch, name, start)
        write_small_text(spark, f"{root}/_ids/{batch_id}", str(start + n))
        return rows
    return prepare


# ---- append-only results through the exactly-once file sink ----------------------

def dedup_events(stream: DataFrame) -> DataFrame:
    """Drop re-delivered records: equal in every column but the file they came in."""
    return stream.drop("source_file").dropDuplicates()


def streaming_dedup_events(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The live log without re-delivered duplicates; the first delivery wins."""
    root = _root(spark, root, "stream_dedup")
    writer = (dedup_events(_log_stream(spark, source_dir)).writeStream
              .format("parquet").option("path", f"{root}/out").outputMode("append"))
    run_available(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


# ---- incrementally updated aggregates -------------------------------------------

def _minute_start(ms: str = "ts"):
    return epoch_ms_to_timestamp(F.floor(F.col(ms) / 60_000) * 60_000)


def _hour_start(ms: str = "ts"):
    return epoch_ms_to_timestamp(F.floor(F.col(ms) / 3_600_000) * 3_600_000)


def streaming_plays_per_minute(spark: SparkSession, source_dir: str,
                               root: str | None = None) -> DataFrame:
    """Plays and listeners per one-minute event-time window; late records still count."""
    root = _root(spark, root, "stream_minute")
    plays = _log_stream(spark, source_dir).where(F.col("page") == PLAY_PAGE)
    writer = plays.writeStream.foreachBatch(new_record_counter(
        root, "ts", {"window_start": _minute_start(), "userId": F.col("userId")}, "plays"))
    run_available(writer, f"{root}/checkpoint")
    return (batch_rows(spark, f"{root}/out").groupBy("window_start")
            .agg(F.sum("plays").alias("plays"),
                 F.countDistinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners")))


def streaming_active_users_per_hour(spark: SparkSession, source_dir: str,
                                    root: str | None = None) -> DataFrame:
    """Distinct active users, sessions and records per event-time hour of the live log."""
    root = _root(spark, root, "stream_hour")
    writer = _log_stream(spark, source_dir).writeStream.foreachBatch(new_record_counter(
        root, "ts", {"hour_start": _hour_start(), "userId": F.col("userId"), "sessionId": F.col("sessionId")}, "events"))
    run_available(writer, f"{root}/checkpoint")
    return (batch_rows(spark, f"{root}/out").groupBy("hour_start")
            .agg(F.countDistinct(F.when(F.col("userId") != "", F.col("userId"))).alias("active_users"),
                 F.countDistinct("sessionId").alias("sessions"),
                 F.sum("events").alias("events")))


# ---- per-user session windows with arbitrary lateness ------------------------------

SESSION_STATE = "starts array<long>, ends array<long>, events array<long>, plays array<long>"
SESSION_OUT = ("user_id int, session_start_ms long, session_end_ms long, events long, plays long")


def _merge_intervals(items: list[tuple[int, int, int, int]], gap: int):
    """Sweep (start, end, events, plays) intervals, joining those within ``gap``."""
    items.sort()
    out = []
    for s, e, n, p in items:
        if out and s - out[-1][1] <= gap:
            ps, pe, pn, pp = out[-1]
            out[-1] = (ps, max(pe, e), pn + n, pp + p)
        else:
            out.append((s, e, n, p))
    return out


def _chunk_intervals(pdf: pd.DataFrame, gap: int) -> list[tuple[int, int, int, int]]:
    """Sessions of one chunk of rows, computed column-wise: sort, split at gaps, sum."""
    if pdf.empty:
        return []
    pdf = pdf.sort_values("ts", kind="stable")
    ts = pdf["ts"].to_numpy(dtype=np.int64)
    starts = np.concatenate(([True], np.diff(ts) > gap))
    group = np.cumsum(starts)
    agg = pd.DataFrame({"g": group, "ts": ts, "p": pdf["is_play"].to_numpy(dtype=np.int64)}) \
        .groupby("g").agg(s=("ts", "min"), e=("ts", "max"), n=("ts", "size"), p=("p", "sum"))
    return list(zip(agg["s"].tolist(), agg["e"].tolist(), agg["n"].tolist(), agg["p"].tolist()))


def session_state_update(key, chunks, state, gap: int = INACTIVITY_GAP_MS):
    """Fold new (deduplicated) rows of one user into its stored sessions.

    Rows arrive as Arrow-sized chunks; each chunk is reduced to intervals
    before merging, so memory follows the user's number of sessions, not
    rows.  A late row can extend a session or bridge two into one.
    """
    sessions = []
    if state.exists:
        starts, ends, events, plays = state.get
        sessions = list(zip(starts, ends, events, plays))
    for pdf in chunks:
        sessions = _merge_intervals(sessions + _chunk_intervals(pdf, gap), gap)
    state.update(([s[0] for s in sessions], [s[1] for s in sessions],
                  [s[2] for s in sessions], [s[3] for s in sessions]))
    user = None if key[0] is None else int(key[0])
    yield pd.DataFrame({"user_id": pd.array([user] * len(sessions), dtype="Int32"),
                        "session_start_ms": [s[0] for s in sessions],
                        "session_end_ms": [s[1] for s in sessions],
                        "events": [s[2] for s in sessions],
                        "plays": [s[3] for s in sessions]})


def streaming_session_windows(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per-user activity sessions closed after 30 idle minutes, maintained as rows stream in."""
    root = _root(spark, root, "stream_sessions")
    rows = (_log_stream(spark, source_dir).where(F.col("userId") != "").dropDuplicates()
            .select(parse_user_id("userId").alias("user_id"), "ts",
                    (F.col("page") == PLAY_PAGE).cast("int").alias("is_play")))
    sessions = rows.groupBy("user_id").applyInPandasWithState(
        session_state_update, SESSION_OUT, SESSION_STATE, "update", GroupStateTimeout.NoTimeout)
    writer = sessions.writeStream.outputMode("update").foreachBatch(
        batch_versioned_writer(f"{root}/out"))
    run_available(writer, f"{root}/checkpoint")
    current = latest_versions(spark, f"{root}/out", ["user_id"])
    return current.select("user_id",
                          epoch_ms_to_timestamp("session_start_ms").alias("session_start"),
                          epoch_ms_to_timestamp("session_end_ms").alias("session_end"),
                          "events", "plays")


# ---- continuously maintained fact table and staging ingest -------------------------

def streaming_songplays(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The songplays fact, kept up to date as log records stream in (catalogue static)."""
    root = _root(spark, root, "stream_songplays")
    songs = staged_songs_view(read_table(spark, source_dir, "song_records"))
    plays = (_log_stream(spark, source_dir).where(F.col("page") == PLAY_PAGE)
             .select(start_time_of("ts").alias("start_time"),
                     parse_user_id("userId").alias("user_id"), "level",
                     F.col("sessionId").alias("session_id"), "location",
                     F.col("userAgent").alias("user_agent"), "artist", "song"))
    tuples = match_songs(plays, songs).select(*FACT_COLUMNS).dropDuplicates()

    ids = _dense_ids(root, "songplay_id")

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        checked = with_reasons(batch, SONGPLAYS)
        return ids(checked.where(F.size(REASONS) == 0).drop(REASONS), batch_id)

    writer = tuples.writeStream.outputMode("append").foreachBatch(
        batch_versioned_writer(f"{root}/songplays", prepare))
    run_available(writer, f"{root}/checkpoint")
    out = batch_rows(spark, f"{root}/songplays")
    if out is None:
        return spark.createDataFrame([], SONGPLAYS.schema)
    return out.select(*SONGPLAYS.names)


def streaming_log_file_ingest(spark: SparkSession, source_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log files into staging as they land, each file once, resumable from its checkpoint."""
    root = _root(spark, root, "stream_ingest")
    paths = read_path_list(read_table(spark, source_dir, "log_jsonpaths"))
    mapping = Mapping.by_paths(STAGING_EVENTS, paths)
    files = parquet_stream(spark, f"{source_dir.rstrip('/')}/log_files.parquet",
                           max_files_per_trigger).dropDuplicates(["file_path"])
    staging_out = f"{root}/staging_events"
    quarantine_out = f"{root}/quarantine"

    ids = _dense_ids(root, STAGING_EVENTS.identity)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        outcome = persisted(parse_outcome(batch, mapping))
        try:
            batch_versioned_writer(quarantine_out)(problems_of(outcome), batch_id)
            batch_versioned_writer(staging_out, lambda df, i: ids(
                loadable(df, STAGING_EVENTS), i))(outcome, batch_id)
        finally:
            outcome.unpersist()

    writer = files.writeStream.outputMode("append").foreachBatch(ingest)
    run_available(writer, f"{root}/checkpoint")
    out = batch_rows(spark, staging_out)
    if out is None:
        return spark.createDataFrame([], STAGING_EVENTS.schema)
    return out.select(*STAGING_EVENTS.names)


# ---- DuckDB statements of the final state of each stream ----------------------

STREAMING_DEDUP_EVENTS_SQL = """
SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level,
       location, method, page, registration, sessionId, song, status, ts, userAgent, userId
FROM listen_events
"""

STREAMING_PLAYS_PER_MINUTE_SQL = """
SELECT make_timestamp((ts // 60000) * 60000 * 1000) AS window_start, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong') GROUP BY 1
"""

STREAMING_ACTIVE_USERS_PER_HOUR_SQL = """
SELECT make_timestamp((ts // 3600000) * 3600000 * 1000) AS hour_start,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
       count(DISTINCT sessionId) AS sessions, count(*) AS events
FROM (SELECT DISTINCT * FROM listen_events) GROUP BY 1
"""

STREAMING_SESSION_WINDOWS_SQL = """
WITH e AS (SELECT DISTINCT * FROM listen_events WHERE userId <> ''),
g AS (SELECT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
             ts, page,
             CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                    OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000
                  THEN 1 ELSE 0 END AS new
      FROM e),
n AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY user_id, sn
"""
