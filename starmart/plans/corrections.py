"""Star tables that follow corrected log files.

A log file may be delivered again with other content.  Its latest delivery then counts alone:
rows of the star that only the earlier one supported disappear, new ones are added, and all
others stay where they are, with their ids.

Deliveries are stored side by side and never changed; a list of files names the latest for each.
Only the seconds and users that a correction touches are built again to see what still supports a row.
Records and rows outside their range are left out before anything is moved to compare it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import parse_user_id
from starmart.functions.time import start_time_of
from starmart.operators.constraints import enforce
from starmart.plans import star
from starmart.session import checkpoint_root
from starmart.sources.tables import staged_events_view
from starmart.spec import SONGPLAYS, TIME, USERS, TableSpec
from starmart.warehouse import Warehouse, list_names, read_small_text, write_small_text

#: Per table, the column that tells which log records can support a row, and its value in a record.
_SUPPORT = {
    SONGPLAYS: ("start_time", lambda: start_time_of("ts")),
    USERS: ("user_id", lambda: parse_user_id("userId")),
    TIME: ("start_time", lambda: start_time_of("ts")),
}
_LIVE, _DEAD = "live", "dead"


def _same_rows(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def _in_range(df: DataFrame, value: Column, of: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``value`` is NULL or within the range of ``column`` in ``of``; all others for ``left_anti``."""
    ends = F.broadcast(of.agg(F.min(column).alias("_low"), F.max(column).alias("_high")))
    return df.join(ends, value.isNull() | value.between(F.col("_low"), F.col("_high")), how)


class CorrectableStar:
    """songplays, users and time below ``root``, kept in line with the latest delivery of every log file.

    A delivery that stopped half-way is undone by the next one: what it may have
    added disappears unless something else supports it.
    """

    def __init__(self, spark: SparkSession, root: str, songs: DataFrame):
        checkpoint_root(spark)
        self.spark, self.root, self.songs = spark, root.rstrip("/"), songs
        self.wh = Warehouse(spark, f"{self.root}/star")
        self.wh.attach(_SUPPORT)

    def _states(self) -> dict[str, str | None]:
        """Every delivery begun, in order, with its state; None for one that stopped half-way."""
        return {name: read_small_text(self.spark, f"{self.root}/_states/{name}")
                for name in (n.removeprefix("delivery=") for n in list_names(self.spark, f"{self.root}/records"))}

    def _records(self, deliveries: list[str], like: DataFrame) -> DataFrame:
        if not deliveries:
            return like.limit(0).withColumn("delivery", F.lit(""))
        return self.spark.read.parquet(f"{self.root}/records").where(F.col("delivery").isin(deliveries))

    def _rows(self, spec: TableSpec, records: DataFrame) -> DataFrame:
        return star.STAR_BUILDERS[spec.name](staged_events_view(records), self.songs).select(*spec.data_columns)

    def _kept(self, rows: DataFrame) -> DataFrame:
        """``rows``, stored compressed because several steps read them."""
        folder = f"{self.root}/changes/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def deliver(self, records: DataFrame) -> DataFrame:
        """Take in log records with their ``source_file``; returns how songplays changed.

        ``change`` is ``removed`` or ``added``.  Everything delivered earlier under the same
        file names is replaced.
        """
        states = self._states()
        live, stopped = ([d for d, s in states.items() if s == wanted] for wanted in (_LIVE, None))
        name = f"{len(states):06d}-{uuid.uuid4().hex[:8]}"
        records.write.parquet(f"{self.root}/records/delivery={name}")
        records.select("source_file").distinct().write.parquet(f"{self.root}/files/delivery={name}")
        new = self._records([name], records).drop("delivery")
        files = new.select("source_file").distinct()
        if live:
            latest = (self.spark.read.parquet(f"{self.root}/files").where(F.col("delivery").isin(live))
                      .groupBy("source_file").agg(F.max("delivery").alias("delivery")))
            current = self._records(live, records).join(latest, ["source_file", "delivery"], "left_semi").drop("delivery")
        else:
            current = new.limit(0)
        replaced = current.join(files, "source_file", "left_semi").unionByName(
            self._records(stopped, records).drop("delivery"))
        others = current.join(files, "source_file", "left_anti")
        if live or stopped:
            changes = {spec: self._bring_in_line(spec, replaced, new, others) for spec in _SUPPORT}
        else:
            changes = {spec: self._fill(spec, new) for spec in _SUPPORT}
        for delivery in stopped:
            write_small_text(self.spark, f"{self.root}/_states/{delivery}", _DEAD)
        write_small_text(self.spark, f"{self.root}/_states/{name}", _LIVE)
        removed, added = (enforce(rows, SONGPLAYS) for rows in changes[SONGPLAYS])
        return removed.select(F.lit("removed").alias("change"), "*").unionByName(
            added.select(F.lit("added").alias("change"), "*"))

    def _fill(self, spec: TableSpec, new: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add the first rows of a table, with nothing to compare them to; returns no removed rows and those added."""
        self.wh.append(spec, self._rows(spec, new))
        files = self.spark.read.schema(self.wh.stored(spec).schema).parquet(self.wh.location(spec))
        added = files.select(*spec.data_columns)
        return added.where(F.lit(False)), added

    def _bring_in_line(self, spec: TableSpec, replaced: DataFrame, new: DataFrame,
                       others: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Remove a table's rows that nothing supports any more and add those it lacks; returns both."""
        self.wh.create(spec)
        key, value = _SUPPORT[spec]
        wanted = self._kept(self._rows(spec, new))
        doubtful = self._kept(self._rows(spec, replaced).subtract(wanted))
        touched = doubtful.select(F.col(key).alias("touched")).distinct()
        near = _in_range(others, value(), doubtful, key).join(touched, value().eqNullSafe(F.col("touched")), "left_semi")
        lost = self._kept(doubtful.subtract(self._rows(spec, near)))
        stored = _in_range(self.wh.stored(spec), F.col(key), wanted, key)
        fresh = self._kept(wanted.subtract(stored.select(*spec.data_columns)))

        def without_lost(rows: DataFrame) -> DataFrame:
            near_lost = _in_range(rows, F.col(key), lost, key)
            return near_lost.join(lost, _same_rows(near_lost, lost, spec.data_columns), "left_anti").unionByName(
                _in_range(rows, F.col(key), lost, key, "left_anti"))

        if not lost.isEmpty():
            self.wh.rewrite(spec, without_lost, added=fresh)
        elif not fresh.isEmpty():
            self.wh.append(spec, fresh)
        return lost, fresh
