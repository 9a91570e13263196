"""Tables on shared storage: create, drop, checked append and atomic overwrite.

A :class:`Warehouse` is a database in the session catalog whose tables are
external Parquet tables below one root folder (normally under
``spark.checkpoint.dir``).  Each table's data lives in a version folder, and
a small pointer file names the current one, so:

* an **append** is one Spark write into the current version; the output
  committer makes it all-or-nothing, and each table commits on its own;
* an **overwrite** writes a new version and then moves the pointer, so
  readers see the old table or the new one, never a half-written one;
* a new session **attaches** to the same root and re-registers the tables
  from their pointers, which is what restarts rely on.

Every append checks the table spec: rows breaking NOT NULL or a text limit
are set aside with their reasons (the table's ``valid=false`` folder) in the
same single pass that writes the table.
Layouts follow the spec: a distribution key becomes Spark bucketing (with
the sort key sorting each bucket), so tables bucketed alike on the same key
join without a shuffle; a sort key alone becomes range partitioning plus a
per-file sort, which gives Parquet min/max statistics tight ranges.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import REASONS, with_reasons
from starmart.operators.identity import next_identity, with_identity
from starmart.session import checkpoint_root, fresh_database_name
from starmart.spec import ALL_SPECS, TableSpec


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jpath(spark, path)
    return bool(fs.exists(p))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file; readers see the old text or the new, never part of one."""
    fs, p = _jpath(spark, path)
    draft = p.suffix(f".{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), conf).rename(
        fs.makeQualified(draft), fs.makeQualified(p), options)


def read_small_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _jpath(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _jpath(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _jpath(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


@dataclass
class WriteResult:
    table: str
    written: int
    rejected: int


class Warehouse:
    """A database of spec'd tables below ``root``.

    Each table version folder holds every row a write checked: rows that pass
    land in ``valid=true``, rows breaking a rule (with their reasons) in
    ``valid=false``.  Two catalog tables share the folder: ``<name>`` reads
    only ``valid=true`` with the declared schema and layout, and the writer
    table ``<name>__w`` (partitioned by ``valid``) receives inserts.  A write
    is therefore one pass over its input and nothing is cached; row counts
    come from the stored files afterwards.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 buckets: int | None = None, length_unit: str = "bytes"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or fresh_database_name("wh")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.length_unit = length_unit
        self._empty: set[str] = set()
        self._made: set[str] = set()  # version folders of this object's own writes
        # The database lives under the shared root too, not the default warehouse folder.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")

    # ---- names and locations -------------------------------------------------
    def qualified(self, spec: TableSpec | str) -> str:
        name = spec if isinstance(spec, str) else spec.name
        return f"`{self.database}`.`{name}`"

    def _writer_name(self, spec: TableSpec) -> str:
        return f"{spec.name}__w"

    def _pointer(self, name: str) -> str:
        return f"{self.root}/_current/{name}"

    def _new_location(self, name: str) -> str:
        location = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        self._made.add(location)
        return location

    def location(self, spec: TableSpec) -> str | None:
        """Folder of the table's current version; None when absent or dropped."""
        return read_small_text(self.spark, self._pointer(spec.name)) or None

    def quarantine_path(self, spec: TableSpec) -> str:
        """Glob of the set-aside rows of every version of the table."""
        return f"{self.root}/{spec.name}/v-*/valid=false"

    # ---- catalog -------------------------------------------------------------
    def _layout(self, spec: TableSpec, partitions: tuple[str, ...]) -> str:
        layout = ""
        if partitions:
            layout += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partitions) + ")"
        if spec.dist_key:
            sort = f" SORTED BY (`{spec.sort_key}`)" if spec.sort_key else ""
            layout += f" CLUSTERED BY (`{spec.dist_key}`){sort} INTO {self.buckets} BUCKETS"
        return layout

    def _ddl(self, spec: TableSpec, location: str) -> str:
        cols = ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in spec.columns)
        return (f"CREATE TABLE IF NOT EXISTS {self.qualified(spec)} ({cols}) USING parquet"
                f"{self._layout(spec, spec.partition_by)} LOCATION '{location}'")

    def _writer_ddl(self, spec: TableSpec, location: str) -> str:
        data = [c for c in spec.columns if c.name not in spec.partition_by]
        parts = [spec.column(c) for c in spec.partition_by]
        cols = [f"`{c.name}` {c.dtype.simpleString()}" for c in data]
        cols += [f"`{REASONS}` array<string>", "`detail` string", "`valid` boolean"]
        cols += [f"`{c.name}` {c.dtype.simpleString()}" for c in parts]
        return (f"CREATE TABLE IF NOT EXISTS {self.qualified(self._writer_name(spec))} "
                f"({', '.join(cols)}) USING parquet"
                f"{self._layout(spec, ('valid',) + tuple(spec.partition_by))} LOCATION '{location}'")

    def _register(self, spec: TableSpec, location: str) -> None:
        reader_location = f"{location}/valid=true"
        make_folder(self.spark, reader_location)
        for name in (spec.name, self._writer_name(spec)):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(self._writer_ddl(spec, location))
        self.spark.sql(self._ddl(spec, reader_location))
        # Partition folders written before registration are listed once here.
        self.spark.sql(f"ALTER TABLE {self.qualified(self._writer_name(spec))} RECOVER PARTITIONS")
        if spec.partition_by:
            self.spark.sql(f"ALTER TABLE {self.qualified(spec)} RECOVER PARTITIONS")

    def exists(self, spec: TableSpec) -> bool:
        return self.location(spec) is not None

    def create(self, spec: TableSpec) -> None:
        """Create an empty table; an existing table is left alone."""
        current = self.location(spec)
        if current is not None:
            if not self.spark.catalog.tableExists(f"{self.database}.{spec.name}"):
                self._register(spec, current)
            return
        location = self._new_location(spec.name)
        self._register(spec, location)
        write_small_text(self.spark, self._pointer(spec.name), location)
        self._empty.add(spec.name)

    def drop(self, spec: TableSpec) -> None:
        """Remove a table and its rows from view; no error when it is absent.

        The data folder is detached (its pointer is blanked), not deleted: it
        may still be read by someone else, and a later create starts a new
        version folder.
        """
        for name in (spec.name, self._writer_name(spec)):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        if path_exists(self.spark, self._pointer(spec.name)):
            write_small_text(self.spark, self._pointer(spec.name), "")
        self._empty.discard(spec.name)

    def reset(self, specs=ALL_SPECS) -> None:
        """Drop and recreate every table from one list of specs."""
        for spec in specs:
            self.drop(spec)
        for spec in specs:
            self.create(spec)

    def attach(self, specs=ALL_SPECS) -> None:
        """Register the tables an earlier session left under the same root."""
        for spec in specs:
            current = self.location(spec)
            if current is not None:
                self._register(spec, current)

    def table(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self.qualified(spec))

    def count(self, spec: TableSpec) -> int:
        return self.table(spec).count()

    # ---- writes --------------------------------------------------------------
    def _conform(self, df: DataFrame, spec: TableSpec, side: tuple[str, ...] = (),
                 columns: list[str] | None = None) -> DataFrame:
        """Assignment cast: columns by position into ``columns`` (default: all data columns) and their types.

        Data columns not named are NULL.  Columns named in ``side`` are not data;
        they are kept as ``_side_<name>``.
        """
        targets = list(columns or spec.data_columns)
        if len(set(targets)) < len(targets) or not set(targets) <= set(spec.data_columns):
            raise ValueError(f"{spec.name} cannot take the columns {targets}")
        sources = [c for c in df.columns if c not in side]
        if len(sources) != len(targets):
            raise ValueError(f"{spec.name} takes {len(targets)} columns, got {len(sources)}")
        given = {dst: F.col(f"`{src}`") for src, dst in zip(sources, targets)}
        return df.select(*[given.get(c, F.lit(None)).cast(spec.column(c).dtype).alias(c) for c in spec.data_columns],
                         *[F.col(f"`{c}`").alias(f"_side_{c}") for c in side])

    def _laid_out(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        if spec.dist_key:
            # Rows of a key meet, so a write adds few files per bucket.  Adaptive
            # execution merges small partitions and splits that of a hot key over
            # several tasks, which then each add a file to its bucket.
            return df.hint("rebalance", spec.dist_key)
        if spec.sort_key:
            # Range partitioning on the sort key plus a tie-breaker spreads a
            # dominant value (e.g. unknown year 0) over many files.
            ties = [c for c in spec.data_columns if c != spec.sort_key][:1]
            return (df.repartitionByRange(spec.sort_key, *ties)
                    .sortWithinPartitions(spec.sort_key))
        return df

    def _checked_rows(self, spec: TableSpec, df: DataFrame, start: int, reasons: str | None = None,
                      detail: str | None = None, columns: list[str] | None = None) -> DataFrame:
        """Rows as the writer table stores them, laid out, with what is wrong with each; ids begin at ``start``."""
        side = tuple(c for c in (reasons, detail) if c)
        checked = with_reasons(self._conform(df, spec, side, columns), spec, self.length_unit)
        if reasons:
            checked = checked.withColumn(REASONS, F.array_distinct(F.concat(
                F.coalesce(F.col(f"_side_{reasons}"), F.array().cast("array<string>")),
                F.col(REASONS))))
        detail_col = (F.when(F.size(REASONS) > 0, F.col(f"_side_{detail}")) if detail
                      else F.lit(None).cast("string"))
        laid_out = self._laid_out(checked.withColumn("detail", detail_col), spec)
        if spec.identity:  # after the shuffle, so that a task that runs again can't repeat another's ids
            laid_out = with_identity(laid_out, spec.identity, start)
        data = [c.name for c in spec.columns if c.name not in spec.partition_by]
        return laid_out.select(
            *data, REASONS, "detail", (F.size(REASONS) == 0).alias("valid"), *spec.partition_by)

    def _store_version(self, spec: TableSpec, rows: DataFrame) -> None:
        """Write rows to a new version folder, then make it the table's current one."""
        target = self._new_location(spec.name)
        staging = f"{spec.name}__v{uuid.uuid4().hex[:8]}"
        make_folder(self.spark, target)
        staged = TableSpec(staging, spec.columns, spec.primary_key, spec.identity,
                           spec.dist_key, spec.sort_key, spec.partition_by)
        self.spark.sql(self._writer_ddl(staged, target))
        rows.write.insertInto(self.qualified(self._writer_name(staged)))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(self._writer_name(staged))}")
        self._register(spec, target)
        write_small_text(self.spark, self._pointer(spec.name), target)

    def _refresh(self, spec: TableSpec) -> None:
        self._empty.discard(spec.name)
        for name in (spec.name, self._writer_name(spec)):
            self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def _next_identity(self, spec: TableSpec) -> int:
        if not spec.identity or spec.name in self._empty:
            return 0
        return next_identity(self.stored(spec), spec.identity)

    def _write_checked(self, spec: TableSpec, df: DataFrame, overwrite: bool,
                       reasons: str | None = None, detail: str | None = None,
                       columns: list[str] | None = None) -> WriteResult:
        self.create(spec)
        rows = self._checked_rows(spec, df, 0 if overwrite else self._next_identity(spec), reasons, detail, columns)
        before = (0, 0) if (overwrite or spec.name in self._empty) else self._tally(spec)
        if overwrite:
            self._store_version(spec, rows)
        else:
            rows.write.insertInto(self.qualified(self._writer_name(spec)))
        self._refresh(spec)
        ok, bad = self._tally(spec)
        return WriteResult(spec.name, ok - before[0], bad - before[1])

    def stored(self, spec: TableSpec) -> DataFrame:
        """Every stored row of the table, those set aside included, with ``reasons``, ``detail`` and ``valid``."""
        return self.spark.table(self.qualified(self._writer_name(spec)))

    def rewrite(self, spec: TableSpec, change: Callable[[DataFrame], DataFrame], added: DataFrame | None = None,
                columns: list[str] | None = None) -> None:
        """Store the table anew after ``change`` of its ``stored`` rows; rows that stay keep their ids.

        ``added`` rows are checked as in an append.  Both take effect together, when
        the pointer moves to the new version.
        """
        rows = change(self.stored(spec)).select(*self.stored(spec).columns)
        if added is not None:
            checkpoint_root(self.spark)
            # ids are settled before the layout's shuffle
            rows = rows.unionByName(self._checked_rows(spec, added, self._next_identity(spec), columns=columns).checkpoint())
        self._store_version(spec, self._laid_out(rows, spec))
        self._refresh(spec)

    def remove_earlier_versions(self, spec: TableSpec) -> list[str]:
        """Delete the replaced versions that this object wrote; returns the folders of others that remain.

        Nobody may read those versions any more.  Folders of earlier sessions are left to
        the owner of the storage.
        """
        current, folder = self.location(spec), f"{self.root}/{spec.name}"
        for path in [p for p in self._made if p.startswith(f"{folder}/") and p != current]:
            fs, p = _jpath(self.spark, path)
            fs.delete(p, True)
            self._made.discard(path)
        return [f"{folder}/{name}" for name in list_names(self.spark, folder) if f"{folder}/{name}" != current]

    def _tally(self, spec: TableSpec) -> tuple[int, int]:
        """Stored rows kept and set aside; Parquet answers the counts from file footers.

        Counting the written data (not observing the write) keeps the session
        free of observation state, and assumes one writer per table at a time.
        """
        counts = {r["valid"]: r["n"] for r in
                  self.stored(spec).groupBy("valid").agg(F.count(F.lit(1)).alias("n")).collect()}
        return int(counts.get(True, 0)), int(counts.get(False, 0))

    def append(self, spec: TableSpec, df: DataFrame, reasons: str | None = None,
               detail: str | None = None, columns: list[str] | None = None) -> WriteResult:
        """Append rows matched by position to ``columns``, by default all data columns of the table.

        ``reasons`` names an array<string> column of problems found upstream
        (for example while parsing) and ``detail`` a text column describing
        where a row came from; both are stored only with rows set aside.
        """
        return self._write_checked(spec, df, False, reasons, detail, columns)

    def overwrite(self, spec: TableSpec, df: DataFrame, reasons: str | None = None,
                  detail: str | None = None) -> WriteResult:
        """Replace the table as a whole: new version first, then the pointer moves."""
        return self._write_checked(spec, df, True, reasons, detail)

    def write(self, spec: TableSpec, df: DataFrame, mode: str = "append",
              reasons: str | None = None, detail: str | None = None) -> WriteResult:
        if mode == "append":
            return self.append(spec, df, reasons, detail)
        if mode == "overwrite":
            return self.overwrite(spec, df, reasons, detail)
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")

    def quarantined(self, spec: TableSpec) -> DataFrame | None:
        """Rows set aside by any write of the table, with their reasons."""
        fs, p = _jpath(self.spark, self.root)
        matches = fs.globStatus(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            self.quarantine_path(spec)))
        if not matches:
            return None
        return self.spark.read.parquet(self.quarantine_path(spec))

    # ---- commit records for restartable loads -------------------------------
    def _commit_marker(self, run: str, name: str) -> str:
        return f"{self.root}/_commits/{run}/{name}"

    def mark_committed(self, run: str, name: str, info: dict) -> None:
        write_small_text(self.spark, self._commit_marker(run, name), json.dumps(info))

    def committed(self, run: str) -> dict[str, dict]:
        folder = f"{self.root}/_commits/{run}"
        out = {}
        for name in list_names(self.spark, folder):
            text = read_small_text(self.spark, f"{folder}/{name}")
            out[name] = json.loads(text) if text else {}
        return out
