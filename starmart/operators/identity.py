"""Surrogate identity columns.

Ids are unique, non-negative and increasing within a partition:
``monotonically_increasing_id`` puts the partition number in the upper bits
and the row position in the lower bits, so no task needs to see another
task's rows and nothing funnels through one partition.  An append starts
after the largest id already stored, so repeated appends never reuse an id.
Ids leave gaps, which a surrogate key allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_identity(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Prepend ``name``: unique ids, all at least ``start``."""
    ident = (F.monotonically_increasing_id() + F.lit(int(start))).alias(name)
    return df.select(ident, *df.columns)


def next_identity(existing: DataFrame | None, name: str) -> int:
    """First free id after those in ``existing`` (0 for an empty or absent table)."""
    if existing is None:
        return 0
    top = existing.agg(F.max(name)).first()[0]
    return 0 if top is None else int(top) + 1


def with_dense_identity(df: DataFrame, name: str, start: int = 0) -> tuple[DataFrame, int]:
    """Prepend ``name`` with ids ``start .. start + n - 1``; returns the frame and n.

    One small job counts the rows of each partition (one number per
    partition reaches the driver); each row's id is then its partition's
    offset plus its position, computed inside the task.  ``df`` must give the
    same rows per partition when computed again (deterministic plans do).
    """
    pid = F.spark_partition_id()
    counts = dict(df.groupBy(pid.alias("p")).count().collect())
    parts = max(counts) + 1 if counts else 0
    offsets, total = [], 0
    for p in range(parts):
        offsets.append(total)
        total += counts.get(p, 0)
    if not offsets:
        return df.select(F.lit(None).cast("long").alias(name), *df.columns), 0
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    ident = (F.lit(int(start)) + offset + position).alias(name)
    return df.select(ident, *df.columns), total
