"""Artist rank against a dense power iteration of the same transition graph."""

import os

import duckdb
import numpy as np

from starmart.plans import graph

EDGES_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL),
n AS (SELECT artist, lag(artist) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession,
                                       artist NULLS FIRST, song NULLS FIRST) AS prev FROM p)
SELECT prev, artist, count(*) FROM n WHERE prev IS NOT NULL AND prev <> artist GROUP BY 1, 2
"""


def dense_pagerank(source_dir, d=0.85):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listen_events AS SELECT * FROM "
                f"read_parquet('{os.path.join(source_dir, 'listen_events.parquet')}')")
    nodes = sorted(a for (a,) in con.execute(
        "SELECT DISTINCT artist FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL"
    ).fetchall())
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in con.execute(EDGES_SQL).fetchall():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = (1 - d) / n + d * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return dict(zip(nodes, r))


def test_artist_rank_matches_dense_power_iteration(spark, sf01):
    got = {r.artist: r.score for r in graph.artist_transition_rank(spark, sf01).collect()}
    want = dense_pagerank(sf01)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[a] - want[a]) for a in want) < 1e-9
