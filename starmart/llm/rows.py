"""Helpers the operators share: words, stable splits, and decisions brought back to rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Arrays that one task adds up, and how many times: enough for 64 ** 3 tasks a row that reaches the driver.
_FAN, _STEPS = 64, 3


def word_count(text: str) -> Column:
    """Words in a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def remainder(id_col: str, parts: int) -> Column:
    """CRC-32 of an id's text modulo ``parts``; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % parts


def numbered_matches(docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` that have a decision, whole in ``row``, with the decision's columns and ``nth``.

    ``decisions`` has one row per (``key_id``, ``key_content``): an id and the
    ``xxhash64`` of the text.  Rows of ``docs`` that repeat both are numbered from
    1 in ``nth``, so a decision can be spent on some of them.  The texts are
    shuffled once.
    """
    same = F.col("row_id").eqNullSafe(F.col("key_id")) & (F.col("row_content") == F.col("key_content"))
    one = Window.partitionBy("row_id", "row_content").orderBy(F.lit(1))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_content"))
    return rows.join(decisions, same).withColumn("nth", F.row_number().over(one))


def summed_counts(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                  length: int) -> np.ndarray:
    """The sum of the arrays of ``length`` whole numbers that ``count`` yields in each task.

    A task sends few rows, and they are added up in steps of ``_FAN`` tasks, so that no task and
    not the driver either meets the arrays of all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in count(batches):
            yield pa.RecordBatch.from_arrays([pa.array([counts.astype("<i8").tobytes()], pa.binary())], ["counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(length, np.int64)
        for part in parts["counts"]:
            total += np.frombuffer(part.as_py(), "<i8")
        return pa.table({"part": parts["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    sums = rows.mapInArrow(run, "counts binary").select(F.spark_partition_id().alias("part"), "counts")
    for _ in range(_STEPS):
        sums = sums.withColumn("part", F.floor(F.col("part") / _FAN).cast("int")).groupBy("part").applyInArrow(
            add, "part int, counts binary")
    return sum((np.frombuffer(r.counts, "<i8") for r in sums.collect()), np.zeros(length, np.int64))
