"""Leaving out repeated rows without moving them whole.

Rows are repeats when they agree in every column, but most reports need only a few columns of
those that remain.  Only these travel as they are; all others are compared by a SHA-256 digest of
32 bytes, which takes the place of several hundred bytes of text in memory and in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 over the columns; each value follows its length, so NULL, empty and shifted texts differ."""
    parts = []
    for c in columns:
        value = F.col(f"`{c}`")
        if dict(df.dtypes)[c] in ("double", "float"):
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every different row of ``df``, so rows that differ only in other columns all count."""
    others = [c for c in df.columns if c not in columns]
    if not others:
        return df.select(*columns).distinct()
    return df.select(*columns, _digest(df, others).alias("_others")).distinct().drop("_others")
