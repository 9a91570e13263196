"""A hand-made log and catalogue with the exact star tables they must give.

The rows are invented for the test; each covers one rule of the star
semantics (same-second collapse, fan-out over song ids sharing a title,
case mismatch, NULL join keys, a matching non-play, a user without plays,
year-end truncation and ISO week 1).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.constraints import enforce, key_violations, rejected_rows, with_reasons
from starmart.plans import star
from starmart.session import fresh_folder
from starmart.spec import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from starmart.warehouse import Warehouse

SONG_ROWS = [
    # song_id, title, artist_id, artist_name, location, lat, lon, year, duration
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.9, 10.7, 2009, 200.5),
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.9, 10.7, 2009, 200.5),
    ("S2", "Alpha", "A1", "Ann", "Oslo", 59.9, 10.7, 0, 180.0),
    ("S3", "Beta", "A1", "Ann", "", None, None, 2011, 150.25),
    ("S4", "Gamma", "A2", "Bo", None, None, None, 1999, 99.0),
]

EVENT_ROWS = [
    # ts, page, user_id, level, artist, song, session_id
    (1541105830796, "Home", 39, "free", None, None, 38),
    (1541289600100, "NextSong", 7, "free", "Ann", "Beta", 1),
    (1541289600900, "NextSong", 7, "free", "Ann", "Beta", 1),
    (1541293200000, "NextSong", 7, "paid", "Ann", "Alpha", 2),
    (1541296800000, "NextSong", 8, "free", "ann", "Beta", 3),
    (1541300400000, "NextSong", 9, "free", None, None, 5),
    (1541304000000, "Home", 7, "paid", "Ann", "Beta", 2),
    (1546300799999, "Home", None, "free", None, None, 4),
]


@pytest.fixture(scope="module")
def golden(spark):
    songs = spark.createDataFrame(
        [(1, a_id, lat, lon, loc, name, sid, title, dur, year)
         for sid, title, a_id, name, loc, lat, lon, year, dur in SONG_ROWS],
        "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
        "artist_location string, artist_name string, song_id string, title string, "
        "duration double, year int")
    events = spark.createDataFrame(
        [(artist, "Logged In", "Pat", "F", 0, "Doe", None, level, "Here, ST", "PUT", page, None,
          session, song, 200, ts, "agent", uid)
         for ts, page, uid, level, artist, song, session in EVENT_ROWS],
        ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in STAGING_EVENTS.columns[1:]))
    return events, songs


def _t(s):
    return dt.datetime.fromisoformat(s)


def test_songplays(golden):
    events, songs = golden
    rows = sorted((r.start_time, r.level, r.song_id, r.session_id, r.user_id, r.artist_id)
                  for r in enforce(star.songplay_candidates(events, songs), SONGPLAYS).collect())
    assert rows == [(_t("2018-11-04 00:00:00"), "free", "S3", 1, 7, "A1"),
                    (_t("2018-11-04 01:00:00"), "paid", "S1", 2, 7, "A1"),
                    (_t("2018-11-04 01:00:00"), "paid", "S2", 2, 7, "A1")]


def test_users_songs_artists(golden):
    events, songs = golden
    users = sorted((r.user_id, r.level) for r in star.user_candidates(events).collect())
    assert users == [(7, "free"), (7, "paid"), (8, "free"), (9, "free")]
    assert sorted(r.song_id for r in star.song_candidates(songs).collect()) == ["S1", "S2", "S3", "S4"]
    artists = sorted((r.artist_id, str(r.location)) for r in star.artist_candidates(songs).collect())
    assert artists == [("A1", ""), ("A1", "Oslo"), ("A2", "None")]


def test_time(golden):
    events, _ = golden
    rows = {r.start_time: r for r in star.time_candidates(events).collect()}
    assert len(rows) == 7
    first = rows[_t("2018-11-01 20:57:10")]
    assert (first.hour, first.day, first.week, first.month, first.year, first.weekday) == \
        (20, 1, 44, "11", 2018, "4")
    last = rows[_t("2018-12-31 23:59:59")]
    assert (last.hour, last.day, last.week, last.month, last.year, last.weekday) == \
        (23, 31, 1, "12", 2018, "1")
    sunday = [r for t, r in rows.items() if t.date() == dt.date(2018, 11, 4)]
    assert len(sunday) == 5 and {r.weekday for r in sunday} == {"0"}


def test_key_audit_reports_repeated_user(golden):
    events, _ = golden
    users = enforce(star.user_candidates(events), USERS)
    assert [(r.user_id, r.occurrences) for r in key_violations(users, USERS).collect()] == [(7, 2)]


def test_constraints_set_rows_aside_with_reasons(spark):
    # Invented rows: a NULL key, an over-long id and a level of four two-byte letters.
    users = spark.createDataFrame([(None, "a", "b", "F", "free"), (1, "a", "b", "F", "éééé")],
                                  "user_id int, first_name string, last_name string, "
                                  "gender string, level string")
    reasons = {r.user_id: r.reasons for r in rejected_rows(with_reasons(users, USERS)).collect()}
    assert reasons == {None: ["null:user_id"], 1: ["too_long:level"]}
    assert enforce(users, USERS, unit="chars").count() == 1
    songs = spark.createDataFrame([("S" * 25, "t", "A1", 2000, 1.0)],
                                  "song_id string, title string, artist_id string, year int, "
                                  "duration double")
    assert enforce(songs, SONGS).count() == 0
    staged = spark.createDataFrame([(1, "A1", None, None, "", "Ann", "S" * 25, "t", 1.0, 2000)],
                                   ", ".join(f"{c.name} {c.dtype.simpleString()}"
                                             for c in STAGING_SONGS.columns[1:]))
    assert enforce(staged, STAGING_SONGS).count() == 1


def test_warehouse_quarantines_and_resets(spark, golden):
    events, songs = golden
    wh = Warehouse(spark, fresh_folder(spark, "golden"))
    res = wh.append(TIME, star.time_candidates(events.union(
        events.limit(1).withColumn("ts", F.lit(None).cast("long")))))
    assert (res.written, res.rejected) == (7, 1)
    assert wh.quarantined(TIME).count() == 1
    wh.append(ARTISTS, star.artist_candidates(songs))
    wh.reset()
    assert wh.count(TIME) == 0 and wh.count(ARTISTS) == 0


def test_overwrite_replaces_and_append_doubles(spark, golden):
    _, songs = golden
    wh = Warehouse(spark, fresh_folder(spark, "golden_modes"))
    wh.append(SONGS, star.song_candidates(songs))
    wh.append(SONGS, star.song_candidates(songs))
    assert wh.count(SONGS) == 8
    wh.overwrite(SONGS, star.song_candidates(songs))
    assert wh.count(SONGS) == 4


def test_dense_identity_is_gapless_from_start(spark):
    from starmart.operators.identity import with_dense_identity
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "v")
    got, n = with_dense_identity(df.repartition(5), "rid", 100)
    ids = sorted(r.rid for r in got.collect())
    assert n == 1000 and ids == list(range(100, 1100))
