"""Listener segments: measures against SQL, grouping against the best of many plain k-means runs."""

import numpy as np

from starmart.plans import segments
from tests.conftest import assert_same_rows


def spread(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))


def best_spread(points, k, runs=60):
    draw, best = np.random.default_rng(2), np.inf
    for _ in range(runs):
        means = points[draw.choice(len(points), k, replace=False)]
        for _ in range(60):
            groups = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
            means = np.array([points[groups == g].mean(axis=0) if (groups == g).any() else means[g] for g in range(k)])
        best = min(best, spread(points, groups))
    return best


def test_segments(spark, sf01, odd):
    got = segments.listener_segments(spark, sf01)
    assert_same_rows(got.drop("segment"), sf01, segments.LISTENING_HABITS_SQL)
    rows = got.toPandas()
    points = rows[segments.MEASURES].to_numpy()
    points = (points - points.mean(axis=0)) / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    assert set(rows.segment) <= set(range(5))
    assert spread(points, rows.segment.to_numpy()) <= 1.1 * best_spread(points, 5)
    assert_same_rows(segments.listener_segments(spark, odd).drop("segment"), odd, segments.LISTENING_HABITS_SQL)


def test_nobody_and_one_listener(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/listen_events.parquet")
    for name, count in (("none", 0), ("one", 1)):
        events.where("page = 'NextSong' AND userId <> ''").limit(count).write.parquet(f"{tmp_path}/{name}/listen_events.parquet")
        got = segments.listener_segments(spark, f"{tmp_path}/{name}")
        assert got.columns == ["user_id", *segments.MEASURES, "segment"] and got.count() == count
