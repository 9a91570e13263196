"""Ordered-sequence operators that do not put a whole key in one task.

A window ``PARTITION BY key ORDER BY ts`` sends every row of a key to one
task; when one user or session holds a large share of the log, that task
holds it too.  These operators partition by (key, time bucket) instead:

* within a bucket, a plain window gives each row its predecessor or running
  total;
* one summary row per (key, bucket) (its last row, its total) is computed by
  a hash aggregate, and a window over those summaries, ordered by bucket,
  carries the value across bucket borders.  That window sees one row per
  bucket of a key, which the bucket width bounds;
* the summaries are joined back on (key, bucket).

The result equals the single-window answer (ties in the order are broken
the same arbitrary way either way).  ``bucket_ms`` trades task size for the
number of summary rows: an hour keeps both small for this log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
_B = "_seq_bucket"
_G = "_seq_group"
_RN = "_seq_rn"


def _bucketed(df: DataFrame, time_col: str, bucket_ms: int) -> DataFrame:
    return df.withColumn(_B, F.floor(F.col(time_col) / F.lit(bucket_ms)))


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  time_col: str, bucket_ms: int = HOUR_MS, prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><value>`` from the previous row of the same key, and ``has_prev``.

    ``order`` must start with ``time_col`` so that buckets follow the order.
    """
    if order[0] != time_col:
        raise ValueError("the order must start with the time column")
    b = _bucketed(df, time_col, bucket_ms)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    local = b.withColumn(_RN, F.row_number().over(w))
    for v in values:
        local = local.withColumn(prefix + v, F.lag(v).over(w))

    last = b.groupBy(*keys, _B).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    carry = last.select(*keys, _B, F.lag("_last").over(
        Window.partitionBy(*keys).orderBy(_B)).alias("_carry"))
    carry = carry.select(*[F.col(k).alias(f"_ck_{k}") for k in keys],
                         F.col(_B).alias("_ck_b"), "_carry")
    cond = F.col(_B) == F.col("_ck_b")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_ck_{k}"))
    joined = local.join(carry, cond, "left")
    first = F.col(_RN) == 1
    out = joined
    for v in values:
        out = out.withColumn(prefix + v, F.when(first, F.col("_carry")[v])
                             .otherwise(F.col(prefix + v)))
    out = out.withColumn("has_prev", F.when(first, F.col("_carry").isNotNull())
                         .otherwise(F.lit(True)))
    return out.drop(_B, _RN, "_carry", "_ck_b", *[f"_ck_{k}" for k in keys])


def with_running_sum(df: DataFrame, keys: list[str], order: list[str], value: str,
                     time_col: str, out_col: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the key's rows up to and including this one.

    Rows that tie in ``order`` get the same sum, that of all of them.
    """
    if order[0] != time_col:
        raise ValueError("the order must start with the time column")
    b = _bucketed(df, time_col, bucket_ms)
    w = Window.partitionBy(*keys, _B).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.withColumn(out_col, F.sum(value).over(w))
    totals = b.groupBy(*keys, _B).agg(F.sum(value).alias("_tot"))
    before = totals.select(*keys, _B, F.coalesce(F.sum("_tot").over(
        Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    before = before.select(*[F.col(k).alias(f"_ck_{k}") for k in keys],
                           F.col(_B).alias("_ck_b"), "_before")
    cond = F.col(_B) == F.col("_ck_b")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_ck_{k}"))
    out = local.join(before, cond, "left").withColumn(
        out_col, F.col(out_col) + F.col("_before"))
    return out.drop(_B, "_before", "_ck_b", *[f"_ck_{k}" for k in keys])


def _grouped(df: DataFrame, keys: list[str], time_col: str, bucket_ms: int) -> DataFrame:
    """Key and bucket as one column.

    Unlike its fields it is never NULL, so that a plain join on it finds NULL keys too and, after a
    window over the same column, needs no further shuffle of the rows.
    """
    return df.withColumn(_G, F.struct(*keys, F.floor(F.col(time_col) / F.lit(bucket_ms)).alias(_B)))


def _with_summary(local: DataFrame, summary: DataFrame, value: str) -> DataFrame:
    """Join each bucket's ``value`` to its rows; rows without a time get none."""
    named = summary.where(F.col(_G)[_B].isNotNull()).select(F.col(_G).alias("_of"), value)
    return local.join(named, F.col(_G) == F.col("_of"), "left").drop("_of", _G)


def with_last_before(df: DataFrame, keys: list[str], order: list, value: str, time_col: str, out_col: str,
                     bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``out_col``: the last non-NULL ``value`` among the key's rows before this one.

    ``order`` holds sort columns, ``time_col`` ascending first.
    """
    w = Window.partitionBy(_G).orderBy(*order)
    before, whole = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grouped = _grouped(df, keys, time_col, bucket_ms)
    local = grouped.select("*", F.last(value, True).over(before).alias(out_col), F.last(value, True).over(whole).alias("_last"))
    earlier = Window.partitionBy(*[F.col(_G)[k] for k in keys]).orderBy(F.col(_G)[_B]).rowsBetween(Window.unboundedPreceding, -1)
    carry = local.groupBy(_G).agg(F.any_value("_last").alias("_last")).withColumn("_carry", F.last("_last", True).over(earlier))
    return _with_summary(local.drop("_last"), carry, "_carry").withColumn(out_col, F.coalesce(out_col, "_carry")).drop("_carry")


def with_next_time(df: DataFrame, keys: list[str], of, time_col: str, out_col: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``out_col``: the closest later time among the key's rows for which ``of`` holds; equal times are not later."""
    marked = _grouped(df, keys, time_col, bucket_ms).withColumn("_time", F.when(of, F.col(time_col)))
    later = Window.partitionBy(_G).orderBy(F.desc(time_col)).rangeBetween(Window.unboundedPreceding, -1)
    local = marked.withColumn(out_col, F.last("_time", True).over(later))
    after = Window.partitionBy(*[F.col(_G)[k] for k in keys]).orderBy(F.desc(F.col(_G)[_B])).rowsBetween(Window.unboundedPreceding, -1)
    carry = marked.groupBy(_G).agg(F.min("_time").alias("_first")).withColumn("_carry", F.last("_first", True).over(after))
    return _with_summary(local.drop("_time"), carry, "_carry").withColumn(out_col, F.coalesce(out_col, "_carry")).drop("_carry")
