"""Streaming jobs: final state equals the batch answer, across batches and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.plans import star
from starmart.streaming import jobs as sj
from tests.conftest import assert_same_rows, normalise


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return normalise([tuple(r) for r in df.select(*cols).collect()], cols)


@pytest.fixture(scope="module")
def split_source(spark, sf01):
    """A source folder whose log arrives as several files, in shuffled time order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(os.path.join(sf01, "listen_events.parquet"))
    parts = log.withColumn("_part", F.abs(F.xxhash64("ts", "sessionId")) % 3)
    first = os.path.join(folder, "first")
    for name in ("song_records", "log_jsonpaths"):
        spark.read.parquet(os.path.join(sf01, f"{name}.parquet")).write.parquet(
            os.path.join(first, f"{name}.parquet"))
    parts.where("_part < 2").drop("_part").repartition(4).write.parquet(
        os.path.join(first, "listen_events.parquet"))
    return folder, parts


def _add_rest(spark, folder, parts):
    parts.where("_part = 2").drop("_part").repartition(2).write.mode("append").parquet(
        os.path.join(folder, "first", "listen_events.parquet"))


CASES = [
    (sj.streaming_dedup_events, sj.STREAMING_DEDUP_EVENTS_SQL),
    (sj.streaming_plays_per_minute, sj.STREAMING_PLAYS_PER_MINUTE_SQL),
    (sj.streaming_active_users_per_hour, sj.STREAMING_ACTIVE_USERS_PER_HOUR_SQL),
    (sj.streaming_session_windows, sj.STREAMING_SESSION_WINDOWS_SQL),
    (sj.streaming_songplays, star.SONGPLAYS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_stream_final_state_matches_sql(spark, sf01, query, sql):
    drop = ("songplay_id",) if query is sj.streaming_songplays else ()
    assert_same_rows(query(spark, sf01), sf01, sql, drop)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_stream_survives_restart_with_late_files(spark, sf01, query, sql, tmp_path_factory):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(os.path.join(sf01, "listen_events.parquet"))
    src = os.path.join(folder, "src")
    for name in ("song_records",):
        spark.read.parquet(os.path.join(sf01, f"{name}.parquet")).write.parquet(
            os.path.join(src, f"{name}.parquet"))
    parts = log.withColumn("_part", F.abs(F.xxhash64("ts", "sessionId")) % 3)
    parts.where("_part < 2").drop("_part").repartition(3).write.parquet(
        os.path.join(src, "listen_events.parquet"))
    root = os.path.join(folder, "job")
    query(spark, src, root=root)
    parts.where("_part = 2").drop("_part").repartition(2).write.mode("append").parquet(
        os.path.join(src, "listen_events.parquet"))
    again = query(spark, src, root=root)
    drop = ("songplay_id",) if query is sj.streaming_songplays else ()
    assert_same_rows(again, sf01, sql, drop)
    if query is sj.streaming_songplays:
        ids = again.select("songplay_id")
        assert ids.distinct().count() == ids.count()


@pytest.mark.parametrize("query", [sj.streaming_plays_per_minute, sj.streaming_active_users_per_hour])
def test_counts_keep_no_records_in_memory(spark, sf001, query):
    """Earlier records are looked up in storage, so the stream has no state that grows with the log."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert query(spark, sf001, root=root).count() > 0
    assert os.path.isdir(os.path.join(root, "checkpoint")) and not os.path.exists(os.path.join(root, "checkpoint", "state"))
