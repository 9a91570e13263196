"""One song per play, payouts and charts against SQL, on the landed rows and on titles with many songs."""

import random

import duckdb
import pytest

from starmart.plans import settlement
from tests.conftest import assert_same_rows

CASES = [
    (settlement.resolve_songplays, settlement.RESOLVE_SONGPLAYS_SQL),
    (settlement.monthly_artist_payouts, settlement.MONTHLY_ARTIST_PAYOUTS_SQL),
    (settlement.weekly_song_charts, settlement.WEEKLY_SONG_CHARTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.fixture(scope="module")
def crowded(spark, sf001, tmp_path_factory):
    """Made-up plays and songs: few titles, many durations, ties on both sides of a length, several weeks."""
    draw = random.Random(4)
    folder = tmp_path_factory.mktemp("crowded")
    lengths = [0.0, 59.5, 60.0, 60.5, 119.0, 121.0, 300.25, 4000.0]

    def write(name, rows):
        like = spark.read.parquet(f"{sf001}/{name}.parquet").schema
        frame = spark.createDataFrame([tuple(row.get(f.name) for f in like) for row in rows], like)
        frame.write.parquet(str(folder / f"{name}-parts"))
        duckdb.execute(f"COPY (SELECT * FROM read_parquet('{folder}/{name}-parts/*.parquet')) TO '{folder}/{name}.parquet' (FORMAT parquet)")

    write("listen_events", [{
        "source_file": "f", "auth": "Logged In", "method": "PUT", "status": 200, "page": draw.choice(["NextSong", "NextSong", "Home"]),
        "artist": draw.choice(["a", "a", "A", None]), "song": draw.choice(["x", "x", "é", None]), "length": draw.choice([*lengths, 90.0, None]),
        "level": draw.choice(["free", "paid"]), "userId": draw.choice(["7", "8", "9", "", None]), "itemInSession": draw.randint(0, 3),
        "sessionId": draw.choice([1, 2]), "ts": 1_541_000_000_000 + draw.randint(0, 40) * 86_400_000} for _ in range(800)])
    write("song_records", [{
        "source_file": str(i), "artist_name": draw.choice(["a", "a", "A"]), "title": draw.choice(["x", "é", "z"]), "duration": draw.choice(lengths),
        "song_id": f"S{draw.randint(0, 60)}", "artist_id": f"A{draw.randint(0, 3)}", "num_songs": 1, "year": 0} for i in range(120)])
    return str(folder)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_report_matches_sql(spark, sf01, odd, crowded, query, sql):
    for folder in (crowded, odd, sf01):
        assert_same_rows(query(spark, folder), folder, sql, drop=("songplay_id",))


def test_a_months_amounts_add_up_to_its_paying_users(spark, sf01):
    total = settlement.monthly_artist_payouts(spark, sf01).selectExpr("sum(amount)").first()[0]
    plays = settlement.resolve_songplays(spark, sf01)
    assert plays.select("songplay_id").distinct().count() == plays.count()
    payers = plays.where("level = 'paid' AND user_id IS NOT NULL").selectExpr("trunc(start_time, 'month')", "user_id").distinct().count()
    assert total == pytest.approx(payers)
