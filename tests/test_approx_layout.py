"""Approximate queries within their error bounds, the sample's properties, and layouts."""

import math
import os

import duckdb

from starmart.plans import layout
from tests.conftest import assert_same_rows


def _con(source_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listen_events AS SELECT * FROM "
                f"read_parquet('{os.path.join(source_dir, 'listen_events.parquet')}')")
    return con


def test_colocated_layout_matches_sql_and_has_no_exchange(spark, sf01):
    df = layout.colocated_star_layout(spark, sf01, buckets=8)
    assert_same_rows(df, sf01, layout.COLOCATED_STAR_LAYOUT_SQL)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, plan


def test_partitioned_export_matches_sql_and_replaces(spark, sf01):
    from starmart.session import fresh_folder
    root = fresh_folder(spark, "test_export")
    first = layout.partitioned_star_export(spark, sf01, root=root)
    assert_same_rows(first, sf01, layout.PARTITIONED_STAR_EXPORT_SQL)
    again = layout.partitioned_star_export(spark, sf01, root=root)
    assert_same_rows(again, sf01, layout.PARTITIONED_STAR_EXPORT_SQL)
