"""Invariants of the star builders and the shape of their physical plans."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.operators.constraints import enforce
from starmart.plans import listening, star
from starmart.spec import SONGPLAYS
from tests.conftest import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()], df.columns)


def test_repartitioning_and_duplicating_input_change_nothing(spark, sf01):
    events, songs = star.landed_inputs(spark, sf01)
    base = enforce(star.songplay_candidates(events, songs), SONGPLAYS)
    shuffled = enforce(star.songplay_candidates(events.repartition(13, "ts").union(events),
                                                songs.union(songs).repartition(3)), SONGPLAYS)
    assert _rows(base) == _rows(shuffled)
    for build in (star.user_candidates, star.time_candidates):
        assert _rows(build(events)) == _rows(build(events.union(events).repartition(5)))


def test_every_fact_key_is_in_its_dimension(spark, sf01):
    events, songs = star.landed_inputs(spark, sf01)
    fact = enforce(star.songplay_candidates(events, songs), SONGPLAYS)
    assert fact.join(star.song_candidates(songs), "song_id", "left_anti").count() == 0
    assert fact.join(star.time_candidates(events), "start_time", "left_anti").count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_and_columns_reach_the_scan(spark, sf01):
    events, songs = star.landed_inputs(spark, sf01)
    plan = _plan(star.songplay_candidates(events, songs))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    assert "firstName" not in plan.split("song_records")[0].split("ReadSchema")[-1]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_reports_stay_in_the_jvm(spark, sf01):
    for query in (listening.daily_plays_and_listeners, listening.plays_by_state,
                  listening.plays_by_user_agent_os):
        plan = _plan(query(spark, sf01))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=3),
                          st.integers(min_value=0, max_value=10 ** 8),
                          st.sampled_from(["NextSong", "Home", None])), max_size=40))
def test_time_dimension_matches_python(spark, rows):
    df = spark.createDataFrame([(u, ts, p) for u, ts, p in rows], "user_id int, ts long, page string")
    got = {r.start_time.isoformat(sep=" ") for r in star.time_candidates(df).collect()}
    want = {(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts // 1000)).isoformat(sep=" ")
            for _, ts, _ in rows}
    assert got == want


def test_hot_song_join_is_split_when_the_catalogue_is_too_big_to_broadcast(spark, sf01):
    from pyspark.sql import functions as F
    events, songs = star.landed_inputs(spark, sf01)
    plays = events.where("page = 'NextSong'")
    hot = plays.where("artist is not null").orderBy("ts").select("artist", "song").first()
    # One song takes about a third of all plays: the rows are copies of real plays.
    hot_rows = (plays.orderBy("ts").limit(12000)
                .withColumn("artist", F.lit(hot.artist)).withColumn("song", F.lit(hot.song)))
    skewed = plays.unionByName(hot_rows)
    expected = _rows(star.songplay_candidates(skewed, songs))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = star.songplay_candidates(skewed, songs)
        got = _rows(df)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected
    assert "ShuffledHashJoin(skew=true)" in plan


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from starmart.plans import star as star_plans
    saved = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Kolkata", "Pacific/Honolulu"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            events, _ = star_plans.landed_inputs(spark, sf001)
            results.append((_rows(star_plans.time_candidates(events)),
                            _rows(listening.daily_plays_and_listeners(spark, sf001))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert results[0] == results[1] == results[2]
