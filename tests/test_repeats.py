"""Exact repeats are left out, while only the columns a report needs are moved whole."""

import re

from starmart.operators.repeats import distinct_rows
from starmart.plans import listening, models, playback, star


def test_rows_that_differ_only_in_other_columns_all_count(spark):
    rows = [(1, "ab", "c", 0.0), (1, "ab", "c", -0.0), (1, "a", "bc", 0.0), (1, None, "c", 0.0), (1, "", "c", 0.0),
            (1, "c", None, 0.0), (1, None, None, None), (1, None, None, None), (None, "ab", "c", 0.0)]
    df = spark.createDataFrame(rows, "k int, a string, b string, x double")
    assert sorted(str(r.k) for r in distinct_rows(df, ["k"]).collect()) == ["1"] * 6 + ["None"]
    assert distinct_rows(df, df.columns).count() == df.distinct().count() == 7


def _moved(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(re.findall(r"hashpartitioning\(.*", plan))


def test_seconds_per_user_moves_no_unused_text(spark, sf001):
    assert "userAgent" not in _moved(listening.listening_seconds_per_user(spark, sf001))


def test_daily_series_moves_no_unused_text(spark, sf001):
    assert "userAgent" not in _moved(models.daily_plays(listening.log(spark, sf001)))


def test_upgrade_comparison_moves_no_unused_text(spark, sf001):
    assert "userAgent" not in _moved(playback.upgrade_listening_change(spark, sf001))


def test_reception_moves_rows_once_for_each_look_at_neighbours(spark, sf001):
    moved = _moved(playback.song_reception(spark, sf001))
    assert "userAgent" not in moved and "coalesce(sessionId" not in moved


def test_plays_are_compared_after_they_leave_the_join(spark, sf001):
    plan = star.songplay_candidates(*star.landed_inputs(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    between = plan[plan.index("REPARTITION_BY_COL"):plan.index("Join")]
    assert "Aggregate" not in between


def test_no_task_sorts_the_plays_of_a_popular_song_to_match_them(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = star.songplay_candidates(*star.landed_inputs(spark, sf001))
        plan = facts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan


def test_more_plays_are_compared_in_more_tasks_not_larger_ones(spark, sf001, monkeypatch):
    events, songs = star.landed_inputs(spark, sf001)
    expected = sorted(map(str, star.songplay_candidates(events, songs).collect()))
    monkeypatch.setattr(star, "PLAYS_PER_TASK", 100)
    facts = star.songplay_candidates(events, songs)
    plays = events.where("page = 'NextSong'").count()
    assert facts.rdd.getNumPartitions() == -(-plays // 100) > 8
    assert sorted(map(str, facts.collect())) == expected
