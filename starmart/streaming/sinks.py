"""Stream sources and restart-safe sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.warehouse import path_exists

BATCH_COL = "batch_id"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files (or one file) as a stream, files taken in arrival order.

    The schema is taken from the files once, up front; a stream never infers
    it per batch.
    """
    schema = spark.read.parquet(path).schema
    source = path
    if _is_file(spark, path):
        # The file source lists folders; a one-file glob keeps the path exact.
        source = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint`` next time."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_versioned_writer(out: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function storing batch N under ``<out>/batch_id=N``.

    A batch is replayed after a restart only if its commit was not recorded;
    when its folder already holds a committed write (``_SUCCESS``), the
    replay is skipped, so every batch lands exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{out}/{BATCH_COL}={batch_id}"
        if path_exists(batch.sparkSession, f"{target}/_SUCCESS"):
            return
        # A micro-batch is bounded; keeping it while it is used twice (ids, then
        # the write) means the stream's stateful steps run once per batch.
        batch = batch.persist()
        try:
            rows = prepare(batch, batch_id) if prepare else batch
            rows.write.mode("overwrite").parquet(target)
        finally:
            batch.unpersist()
    return write


def new_record_counter(root: str, time: str, keys: dict[str, Column], count: str):
    """A ``foreachBatch`` function counting records per key, each record once however often it is delivered.

    Batch N stores its records that no earlier batch had under ``<root>/seen`` and their
    number per key under ``<root>/out``.  Earlier records are looked up in storage, and only
    within the batch's range of ``time``, so nothing is held in memory between batches.
    """
    def new_records(batch: DataFrame, batch_id: int) -> DataFrame:
        if not path_exists(batch.sparkSession, f"{root}/seen"):
            return batch.distinct()
        first, last = batch.agg(F.min(time), F.max(time)).first()
        seen = batch.sparkSession.read.schema(f"{BATCH_COL} long, {batch.schema.toDDL()}").parquet(f"{root}/seen")
        near = F.col(time).between(first, last) | F.col(time).isNull()
        return batch.subtract(seen.where((F.col(BATCH_COL) < batch_id) & near).select(*batch.columns))

    def write(batch: DataFrame, batch_id: int) -> None:
        for folder, rows in (
                ("seen", lambda: new_records(batch, batch_id)),
                ("out", lambda: batch.sparkSession.read.schema(batch.schema).parquet(f"{root}/seen/{BATCH_COL}={batch_id}")
                 .groupBy(*[c.alias(name) for name, c in keys.items()]).agg(F.count(F.lit(1)).alias(count)))):
            target = f"{root}/{folder}/{BATCH_COL}={batch_id}"
            if not path_exists(batch.sparkSession, f"{target}/_SUCCESS"):
                rows().write.mode("overwrite").parquet(target)
    return write


def latest_versions(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Rows of the newest batch that wrote each key (update-mode snapshots)."""
    df = spark.read.parquet(out)
    newest = F.max(BATCH_COL).over(Window.partitionBy(*keys))
    return df.withColumn("_newest", newest).where(F.col(BATCH_COL) == F.col("_newest")) \
             .drop("_newest", BATCH_COL)


def batch_rows(spark: SparkSession, out: str) -> DataFrame:
    """All rows written by a batch-versioned writer, without the batch column."""
    if not path_exists(spark, out):
        return None
    return spark.read.parquet(out).drop(BATCH_COL)
