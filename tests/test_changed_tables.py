"""Stored tables after corrections and erasures."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import erasure, star
from starmart.plans.corrections import CorrectableStar
from starmart.session import fresh_folder
from starmart.sources.tables import staged_songs_view
from starmart.spec import SONGPLAYS
from tests.conftest import assert_same_rows, normalise


def rows_of(df, drop=()):
    columns = [c for c in df.columns if c not in drop]
    return normalise([tuple(r) for r in df.select(*columns).collect()], columns)


@pytest.fixture
def landed(spark, sf001):
    return (spark.read.parquet(os.path.join(sf001, "listen_events.parquet")),
            staged_songs_view(spark.read.parquet(os.path.join(sf001, "song_records.parquet"))))


def test_first_delivery_builds_the_fact_once(spark, landed, monkeypatch):
    events, songs = landed
    built, build = [], star.STAR_BUILDERS["songplays"]
    monkeypatch.setitem(star.STAR_BUILDERS, "songplays", lambda ev, so: built.append(1) or build(ev, so))
    held = CorrectableStar(spark, fresh_folder(spark, "test_first"), songs)
    changes = held.deliver(events)
    assert len(built) == 1
    facts = rows_of(held.wh.table(SONGPLAYS), (SONGPLAYS.identity,))
    assert facts and {r.change for r in changes.select("change").distinct().collect()} == {"added"}
    held.deliver(events.where("page = 'NextSong'").limit(1).withColumn("userId", F.lit("424242")))
    assert rows_of(changes.drop("change"), ()) == facts


def test_erasure_equals_sql(spark, sf01):
    assert_same_rows(erasure.erase_cancelled_users(spark, sf01), sf01, erasure.ERASE_CANCELLED_USERS_SQL, drop=("songplay_id",))
