"""Incremental loading: log files in daily arrival batches, merged into the star.

Files are grouped into batches by the date in their path and processed in
date order, after the catalogue.  For each batch:

1. only files never loaded before are parsed (a ledger of loaded paths);
2. their rows are written to staging under a fresh *attempt* folder;
3. each star table receives only the candidate rows it does not already
   hold (an anti-join over the whole row, NULLs equal), so the tables keep
   their distinct-row grain;
4. a commit record names the batch's attempt; a batch whose files arrive in several
   runs has several.

A run takes all pending batches (or the first ``max_batches``) through
these steps in one pass; each batch still gets its own commit record.

Staging rows and ledger entries are visible only through committed
attempts, so a run stopped anywhere leaves nothing half-visible; a restart
redoes the uncommitted batch under a new attempt, and step 3 adds nothing
twice.  Nothing is deleted: an abandoned attempt is simply never read.

The star merges compare a batch's candidates only with stored rows in the
same ``start_time`` range (fact and time), which Parquet statistics and
the sorted layout let the scan skip to.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.identity import next_identity
from starmart.plans import star
from starmart.plans.jobs import load_staging_events_into, load_staging_songs_into, load_star_into
from starmart.session import fresh_folder
from starmart.sources.json_load import (Mapping, parse_outcome, persisted, problems_of,
                                        read_path_list)
from starmart.sources.tables import read_table, staged_songs_view
from starmart.spec import ARTISTS, SONGPLAYS, SONGS, SPECS_BY_NAME, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from starmart.warehouse import Warehouse, list_names, path_exists, write_small_text

CATALOGUE_BATCH = "0000-00-00-catalogue"
_LEDGER = T.StructType([T.StructField("file_path", T.StringType())])


def batch_of(path_col: str = "file_path") -> F.Column:
    """The arrival batch of a log file: the YYYY-MM-DD date in its name."""
    name = F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)
    day = F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(day != "", day).otherwise(F.lit("9999-99-99-undated"))


class IncrementalLoad:
    """State of an incremental load below ``root``: ledgers, staging attempts, star tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.wh = Warehouse(spark, f"{self.root}/star")
        self.wh.attach()

    # ---- commit records ----------------------------------------------------
    def _commit_path(self, batch: str, attempt: str) -> str:
        return f"{self.root}/_commits/{batch}@{attempt}"

    def committed(self) -> set[str]:
        """Committed attempts as ``batch/attempt``, from one listing of the commit records.

        A batch has several when files of its day arrived later.
        """
        names = list_names(self.spark, f"{self.root}/_commits")
        return {n.replace("@", "/") for n in names if "@" in n and not n.startswith(".") and not n.endswith(".tmp")}

    def _stored(self, name: str) -> DataFrame:
        """Everything written under ``name``, with its ``batch`` and ``attempt``; empty when nothing was."""
        columns = _LEDGER if name == "ledger" else SPECS_BY_NAME[name].schema
        schema = T.StructType([*columns, T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType())])
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _visible(self, name: str) -> DataFrame:
        """Rows from committed attempts only."""
        # Only partition columns are tested, so the filter prunes folders.
        return self._stored(name).where(F.concat_ws("/", "batch", "attempt").isin(sorted(self.committed()))).drop("batch", "attempt")

    def _of_attempt(self, spec, attempt: str) -> DataFrame:
        return self._stored(spec.name).where(F.col("attempt") == attempt).drop("batch", "attempt", spec.identity)

    def staged_events(self) -> DataFrame:
        return self._visible("staging_events")

    def staged_songs(self) -> DataFrame:
        return self._visible("staging_songs")

    def loaded_paths(self) -> DataFrame:
        return self._visible("ledger")

    # ---- a group of batches ------------------------------------------------
    def _stage(self, files: DataFrame, mapping: Mapping, spec, attempt: str, batch: F.Column) -> None:
        """Parse ``files`` into staging rows of this attempt; ``batch`` derives from the path."""
        outcome = persisted(parse_outcome(files, mapping).withColumn("batch", batch))
        try:
            (problems_of(outcome).withColumn("batch", batch).withColumn("attempt", F.lit(attempt))
             .write.mode("append").parquet(f"{self.root}/quarantine/{spec.name}"))
            rows = outcome.where(F.size("problems") == 0)
            start = next_identity(self._stored(spec.name), spec.identity)
            ident = F.monotonically_increasing_id() + F.lit(start)
            (rows.select(ident.alias(spec.identity), *spec.data_columns, "batch")
             .withColumn("attempt", F.lit(attempt))
             .write.mode("append").partitionBy("batch", "attempt").parquet(f"{self.root}/{spec.name}"))
        finally:
            outcome.unpersist()

    def _merge(self, spec, candidates: DataFrame, time_bounded: bool = False) -> None:
        """Append the candidate rows the table does not hold yet."""
        self.wh.create(spec)
        cols = spec.data_columns
        existing = self.wh.table(spec).select(*cols)
        candidates = candidates.select(*cols)
        if time_bounded:
            lo, hi = candidates.agg(F.min("start_time"), F.max("start_time")).first()
            if lo is None:
                return
            # as text, since a plain datetime would be moved by the session's time zone
            lo, hi = (F.lit(str(t)).cast("timestamp_ntz") for t in (lo, hi))
            existing = existing.where(F.col("start_time").between(lo, hi))
        cond = None
        for c in cols:
            part = candidates[c].eqNullSafe(existing[c])
            cond = part if cond is None else cond & part
        fresh = candidates.join(existing, cond, "left_anti")
        self.wh.append(spec, fresh)

    def run_batches(self, batches: list[str], files: DataFrame, mapping: Mapping,
                    catalogue: bool) -> None:
        """Stage the not yet loaded ``files`` of ``batches`` and merge them into the star."""
        attempt = uuid.uuid4().hex[:12]
        files = files.join(self.loaded_paths(), "file_path", "left_anti")
        # No cache of the raw bodies: the ledger reads only the path column,
        # and the parse reads the bodies once.
        if not files.isEmpty():
            (files.select("file_path", "batch").withColumn("attempt", F.lit(attempt))
             .write.mode("append").partitionBy("batch", "attempt")
             .parquet(f"{self.root}/ledger"))
            if catalogue:
                self._stage(files, mapping, STAGING_SONGS, attempt, F.lit(CATALOGUE_BATCH))
                songs = self._of_attempt(STAGING_SONGS, attempt)
                self._merge(SONGS, star.song_candidates(songs))
                self._merge(ARTISTS, star.artist_candidates(songs))
                # earlier plays may match songs that came later
                events = self.staged_events().drop(STAGING_EVENTS.identity)
                self._merge(SONGPLAYS, star.songplay_candidates(events, songs), time_bounded=True)
            else:
                self._stage(files, mapping, STAGING_EVENTS, attempt, batch_of())
                staged = self._of_attempt(STAGING_EVENTS, attempt)
                songs = self.staged_songs().drop(STAGING_SONGS.identity)
                self._merge(SONGPLAYS, star.songplay_candidates(staged, songs), time_bounded=True)
                self._merge(USERS, star.user_candidates(staged))
                self._merge(TIME, star.time_candidates(staged), time_bounded=True)
        for batch in batches:
            write_small_text(self.spark, self._commit_path(batch, attempt),
                             json.dumps({"files": "ledger", "attempt": attempt}))

    # ---- whole load ----------------------------------------------------------
    def run(self, log_files: DataFrame, jsonpaths: DataFrame, song_files: DataFrame,
            max_batches: int | None = None) -> int:
        """Process pending batches in date order, at most ``max_batches`` log batches.

        The catalogue comes first.  Pending batches of one run are staged and
        merged in one pass; each still gets its own commit record.
        """
        mapping = Mapping.by_paths(STAGING_EVENTS, read_path_list(jsonpaths))
        loaded = self.loaded_paths()

        def new(files: DataFrame) -> DataFrame:
            return files.join(loaded, "file_path", "left_anti")

        if not new(song_files).isEmpty():
            self.run_batches([CATALOGUE_BATCH], song_files.withColumn("batch", F.lit(CATALOGUE_BATCH)),
                             Mapping.by_names(STAGING_SONGS), True)
        # The batch list is one short date string per arrival day.
        pending = [r[0] for r in new(log_files).select(batch_of().alias("b")).distinct()
                   .orderBy("b").collect()]
        if max_batches is not None:
            pending = pending[:max_batches]
        if pending:
            files = log_files.withColumn("batch", batch_of()).where(F.col("batch").isin(pending))
            self.run_batches(pending, files, mapping, False)
        return len(pending)

    def row_counts(self) -> list[tuple[str, int]]:
        counts = []
        for name, df in (("staging_events", self.staged_events()),
                         ("staging_songs", self.staged_songs())):
            counts.append((name, df.count()))
        for spec in (SONGPLAYS, USERS, SONGS, ARTISTS, TIME):
            counts.append((spec.name, self.wh.count(spec) if self.wh.exists(spec) else 0))
        return counts


def incremental_log_load(spark: SparkSession, source_dir: str, root: str | None = None,
                         max_batches: int | None = None) -> DataFrame:
    """Load log files batch by batch into the star tables; final row count per table."""
    load = IncrementalLoad(spark, root or fresh_folder(spark, "incremental"))
    load.run(read_table(spark, source_dir, "log_files"),
             read_table(spark, source_dir, "log_jsonpaths"),
             read_table(spark, source_dir, "song_files"), max_batches)
    return spark.createDataFrame(load.row_counts(), "table_name string, row_count bigint")


def backfill_catalogue(wh: Warehouse, song_files: DataFrame) -> DataFrame:
    """Stage new catalogue files and add what they bring to songplays, songs and artists; returns the new facts.

    Plays staged earlier are matched with the new songs alone, and only rows the tables lack
    are added, so files that come again add nothing.
    """
    wh.create(STAGING_SONGS)
    start = {spec: next_identity(wh.stored(spec), spec.identity) for spec in (STAGING_SONGS, SONGPLAYS)}
    load_staging_songs_into(wh, song_files)
    songs = wh.table(STAGING_SONGS).where(F.col(STAGING_SONGS.identity) >= start[STAGING_SONGS]).drop(STAGING_SONGS.identity)
    events = wh.table(STAGING_EVENTS).drop(STAGING_EVENTS.identity)
    for spec in (SONGPLAYS, SONGS, ARTISTS):
        wh.create(spec)
        held = wh.stored(spec).select(*spec.data_columns)
        wh.append(spec, star.STAR_BUILDERS[spec.name](events, songs).select(*spec.data_columns).subtract(held))
    return wh.table(SONGPLAYS).where(F.col(SONGPLAYS.identity) >= start[SONGPLAYS])


def new_catalogue_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facts that the raw catalogue files add to a star built from the raw log and the landed catalogue."""
    wh = Warehouse(spark, fresh_folder(spark, "backfill"))
    load_staging_events_into(wh, read_table(spark, source_dir, "log_files"), read_table(spark, source_dir, "log_jsonpaths"))
    load_star_into(wh, wh.table(STAGING_EVENTS).drop(STAGING_EVENTS.identity),
                   staged_songs_view(read_table(spark, source_dir, "song_records")), tables=("songplays", "songs", "artists"))
    return backfill_catalogue(wh, read_table(spark, source_dir, "song_files"))
