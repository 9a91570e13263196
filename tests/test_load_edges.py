"""Raw loads: deep nesting, text that only looks like a number, and restarts.  All records are made up."""

import json

import pytest
from pyspark.sql import functions as F
from starmart.session import fresh_folder
from starmart.sources.json_split import split_bodies
from starmart.spec import ARTISTS, USERS
from starmart.warehouse import Warehouse


def nested(levels):
    return {"a": nested(levels - 1), "b": "}{"} if levels else {}


def test_deeply_nested_records_load_with_their_neighbours(spark):
    body = "\n".join(json.dumps(x) for x in ({"x": 1}, nested(5), nested(50), {"y": 2}))
    files = spark.createDataFrame([("whole", body), ("cut", body[:-3])], "file_path string, body string")
    assert [r.record_index for r in split_bodies(files).orderBy("record_index").collect()] == [0, 1, 2, 3]


def test_an_insert_can_name_its_columns(spark):
    wh = Warehouse(spark, fresh_folder(spark, "columns"))
    wh.append(USERS, spark.createDataFrame([("free", "7")], "a string, b string"), columns=["level", "user_id"])
    row = wh.table(USERS).first()
    assert (row.user_id, row.level, row.first_name) == (7, "free", None)
    with pytest.raises(ValueError):
        wh.append(USERS, spark.createDataFrame([("free",)], "a string"), columns=["no_such_column"])


def test_a_hot_key_is_written_by_several_tasks(spark):
    wh = Warehouse(spark, fresh_folder(spark, "hot"), buckets=4)
    rows = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("a"), F.col("id"))).alias("artist_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("name"), F.lit(None).alias("location"), F.lit(1.0).alias("latitude"),
        F.lit(2.0).alias("longitude"))
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.advisoryPartitionSizeInBytes",)}
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        wh.append(ARTISTS, rows)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    stored = wh.table(ARTISTS)
    assert stored.count() == 60_000
    assert stored.where("artist_id = 'hot'").select(F.input_file_name()).distinct().count() > 1
