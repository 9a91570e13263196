"""NOT NULL, text-length and primary-key checks against a table spec.

Spark's Parquet tables accept NOT NULL in DDL without enforcing it, reject
primary keys, and count ``VARCHAR(n)`` in characters.  These operators add
the missing checks as ordinary column expressions: each candidate row gets
an array of reasons, empty when it may be written.  Rows with reasons are
set aside in a quarantine table instead of failing the whole write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.spec import TableSpec

REASONS = "reasons"


def _length(c, unit: str):
    if unit == "bytes":
        return F.octet_length(c)
    if unit == "chars":
        return F.char_length(c)
    raise ValueError(f"unit must be 'bytes' or 'chars', not {unit!r}")


def with_reasons(df: DataFrame, spec: TableSpec, unit: str = "bytes") -> DataFrame:
    """Add ``reasons``: one text per broken rule, e.g. ``null:song_id``, ``too_long:level``."""
    checks = []
    for name in spec.required:
        if name in df.columns:
            checks.append(F.when(F.col(name).isNull(), F.lit(f"null:{name}")))
    for name, limit in spec.limits.items():
        if name in df.columns:
            checks.append(F.when(_length(F.col(name), unit) > limit, F.lit(f"too_long:{name}")))
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull()) if checks else F.array().cast("array<string>")
    return df.withColumn(REASONS, reasons)


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size(REASONS) == 0).drop(REASONS)


def rejected_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size(REASONS) > 0)


def enforce(df: DataFrame, spec: TableSpec, unit: str = "bytes") -> DataFrame:
    """Only the rows that satisfy the spec (the rest are dropped, not quarantined)."""
    return valid_rows(with_reasons(df, spec, unit))


def null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per required column present in ``df``: the number of rows with NULL there."""
    cols = [c for c in spec.required if c in df.columns]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(spec.name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).alias("null_rows")) for c in cols])).alias("r")).select("r.*")


def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per limited column: the limit and the rows over it in UTF-8 bytes and in characters."""
    cols = [(c, n) for c, n in spec.limits.items() if c in df.columns]
    aggs = []
    for c, n in cols:
        aggs.append(F.count_if(F.octet_length(c) > n).alias(f"{c}__b"))
        aggs.append(F.count_if(F.char_length(c) > n).alias(f"{c}__c"))
    counts = df.agg(*aggs)
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(spec.name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit(n).alias("limit"), F.col(f"{c}__b").alias("over_bytes"),
                 F.col(f"{c}__c").alias("over_chars")) for c, n in cols])).alias("r")).select("r.*")


def key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Primary-key values held by more than one row, with their number of rows.

    Reported, never rejected: a declared key is informational.  The count is a
    hash aggregate with map-side partial counts, so a hot key costs nothing extra.
    """
    key = list(spec.primary_key)
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))
