"""Session and user analytics against DuckDB statements, and the sequence operators
against plain single-window answers."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.sequence import with_previous, with_running_sum


def _rows():
    # One hot key spread over many buckets, a quiet key, and a NULL key.
    rows = [("hot", t * 997, t % 5) for t in range(400)]
    rows += [("quiet", 5, 1), ("quiet", 7_200_000, 2), (None, 10, 3), (None, 20, 4)]
    return rows


def test_with_previous_equals_single_window(spark):
    df = spark.createDataFrame(_rows(), "k string, ts long, v int")
    got = with_previous(df, ["k"], ["ts"], ["v"], "ts", bucket_ms=10_000)
    w = Window.partitionBy("k").orderBy("ts")
    want = df.withColumn("prev_v", F.lag("v").over(w)).withColumn(
        "has_prev", F.row_number().over(w) > 1)
    key = lambda r: (str(r.k), r.ts)
    assert sorted(got.select("k", "ts", "v", "prev_v", "has_prev").collect(), key=key) == \
        sorted(want.select("k", "ts", "v", "prev_v", "has_prev").collect(), key=key)


def test_with_running_sum_equals_single_window(spark):
    df = spark.createDataFrame(_rows(), "k string, ts long, v int")
    got = with_running_sum(df, ["k"], ["ts"], "v", "ts", "run", bucket_ms=10_000)
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(w))
    key = lambda r: (str(r.k), r.ts)
    assert sorted(got.select("k", "ts", "run").collect(), key=key) == \
        sorted(want.select("k", "ts", "run").collect(), key=key)
