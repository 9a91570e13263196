"""The five star tables against independent DuckDB statements of their rows."""

import pytest

from starmart.plans import star
from tests.conftest import assert_same_rows

CASES = [
    (star.fact_songplays, star.SONGPLAYS_SQL, ("songplay_id",)),
    (star.dim_users, star.USERS_SQL, ()),
    (star.dim_songs, star.SONGS_SQL, ()),
    (star.dim_artists, star.ARTISTS_SQL, ()),
    (star.dim_time, star.TIME_SQL, ()),
]


@pytest.mark.parametrize("build,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_table_matches_duckdb_sql(spark, sf01, build, sql, drop):
    assert_same_rows(build(spark, sf01), sf01, sql, drop)


def test_songplay_ids_unique_non_negative(spark, sf01):
    df = star.fact_songplays(spark, sf01)
    ids = [r[0] for r in df.select("songplay_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) >= 0


@pytest.mark.parametrize("build", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_star_tables_on_odd_rows(spark, odd, build):
    sql = dict((c[0], c[1]) for c in CASES)[build]
    drop = dict((c[0], c[2]) for c in CASES)[build]
    assert_same_rows(build(spark, odd), odd, sql, drop)
