"""The star schema: one song-play fact table and four dimensions.

Each builder takes staging-shaped frames (``staging_events`` and
``staging_songs`` columns, see :mod:`starmart.sources.tables`) and returns
candidate rows: distinct over the whole projected row, NULLs equal, nothing
cleaned.  Constraint checks and identities are applied when a table is
written (:mod:`starmart.warehouse`), so candidates are also what the
constraint reports look at.

Results that look odd but are intended:

* a user seen as free and as paid has two ``users`` rows, and an artist
  spelled with two places has two ``artists`` rows;
* someone who never played a song is not in ``users``, but their events
  are in ``time``, which covers every log row;
* two otherwise identical plays in the same second are one fact row;
* a play whose artist and title name k song ids gives k fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.time import iso_week_of, start_time_of, weekday_sunday0
from starmart.operators.matching import match_songs, song_plays

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]

PLAYS_PER_TASK = 500_000
"""Song plays whose fact rows one task compares; about 0.5 GB of memory with usual texts."""


def songplay_candidates(events: DataFrame, songs: DataFrame,
                        ignore_trailing_blanks: bool = False) -> DataFrame:
    """Distinct matched plays: event time, user and place, song and artist from the catalogue."""
    plays = song_plays(events).select(
        start_time_of("ts").alias("start_time"), "user_id", "level",
        "session_id", "location", "user_agent", "artist", "song")
    # Plays pass by a hash table of the catalogue; a sort-merge join would hold all plays of a popular song to sort them.
    matched = match_songs(plays, songs.hint("shuffle_hash"), ignore_trailing_blanks=ignore_trailing_blanks)
    # Dealt out by time and session first, plays are compared in even parts, not already beside the join,
    # where a popular song's plays would be held a second time.
    keys = ["start_time", "session_id", "user_id"]
    parts = -(-plays.count() // PLAYS_PER_TASK)
    if parts > int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        keys = [parts, *keys]  # more plays mean more tasks, not larger ones
    return matched.select(*FACT_COLUMNS).repartition(*keys).distinct()


def user_candidates(events: DataFrame) -> DataFrame:
    """Distinct user profile and level over song plays, matched or not."""
    return song_plays(events).select(
        "user_id", "first_name", "last_name", "gender", "level").distinct()


def song_candidates(songs: DataFrame) -> DataFrame:
    """Distinct song tuples over the whole catalogue."""
    return songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def artist_candidates(songs: DataFrame) -> DataFrame:
    """Distinct artist id, name and place over the whole catalogue."""
    return songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time_candidates(events: DataFrame) -> DataFrame:
    """Distinct event second of every log row with its calendar parts.

    Only the second is shuffled: parts are derived after deduplication.
    Month and weekday are stored as text, as the table declares them.
    """
    seconds = events.select(start_time_of("ts").alias("start_time")).distinct()
    t = F.col("start_time")
    return seconds.select(
        t,
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        iso_week_of(t).alias("week"),
        F.month(t).cast("string").alias("month"),
        F.year(t).alias("year"),
        weekday_sunday0(t).cast("string").alias("weekday"),
    )


STAR_BUILDERS = {
    "songplays": lambda ev, so: songplay_candidates(ev, so),
    "users": lambda ev, so: user_candidates(ev),
    "songs": lambda ev, so: song_candidates(so),
    "artists": lambda ev, so: artist_candidates(so),
    "time": lambda ev, so: time_candidates(ev),
}


# ---- queries over the landed tables ------------------------------------------
# Each writes its table into a fresh warehouse below the checkpoint root
# (rows breaking NOT NULL or a length limit go to quarantine with reasons)
# and returns the stored table.

def landed_inputs(spark, source_dir: str):
    """The landed log and catalogue, shaped like the staging tables."""
    from starmart.sources.tables import read_table, staged_events_view, staged_songs_view
    events = staged_events_view(read_table(spark, source_dir, "listen_events"))
    songs = staged_songs_view(read_table(spark, source_dir, "song_records"))
    return events, songs


def _write_one(spark, source_dir: str, spec):
    from starmart.session import fresh_folder
    from starmart.warehouse import Warehouse
    events, songs = landed_inputs(spark, source_dir)
    wh = Warehouse(spark, fresh_folder(spark, spec.name))
    wh.append(spec, STAR_BUILDERS[spec.name](events, songs))
    return wh.table(spec)


def fact_songplays(spark, source_dir: str) -> DataFrame:
    """The songplays fact table built from the landed log and catalogue."""
    from starmart.spec import SONGPLAYS
    return _write_one(spark, source_dir, SONGPLAYS)


def dim_users(spark, source_dir: str) -> DataFrame:
    from starmart.spec import USERS
    return _write_one(spark, source_dir, USERS)


def dim_songs(spark, source_dir: str) -> DataFrame:
    from starmart.spec import SONGS
    return _write_one(spark, source_dir, SONGS)


def dim_artists(spark, source_dir: str) -> DataFrame:
    from starmart.spec import ARTISTS
    return _write_one(spark, source_dir, ARTISTS)


def dim_time(spark, source_dir: str) -> DataFrame:
    from starmart.spec import TIME
    return _write_one(spark, source_dir, TIME)


# ---- DuckDB statements over the landed tables as views -----------------
# Used by the tests to state each table's rows independently of Spark.

PLAYS_CTE_SQL = """
plays AS (
  SELECT make_timestamp((ts // 1000) * 1000000) AS start_time,
         CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
         firstName AS first_name, lastName AS last_name, gender, level,
         sessionId AS session_id, location, userAgent AS user_agent, artist, song
  FROM listen_events WHERE page = 'NextSong')"""

SONGPLAYS_SQL = f"""
WITH {PLAYS_CTE_SQL},
cand AS (
  SELECT DISTINCT p.start_time, p.user_id, p.level, s.song_id, s.artist_id,
         p.session_id, p.location, p.user_agent
  FROM plays p JOIN song_records s ON p.artist = s.artist_name AND p.song = s.title)
SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS songplay_id, * FROM cand
WHERE start_time IS NOT NULL AND song_id IS NOT NULL AND artist_id IS NOT NULL
  AND session_id IS NOT NULL AND coalesce(strlen(level), 0) <= 4
  AND coalesce(strlen(song_id), 0) <= 20 AND coalesce(strlen(artist_id), 0) <= 20
  AND coalesce(strlen(location), 0) <= 200
"""

USERS_SQL = f"""
WITH {PLAYS_CTE_SQL}
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays
WHERE user_id IS NOT NULL AND coalesce(strlen(first_name), 0) <= 100
  AND coalesce(strlen(last_name), 0) <= 100 AND coalesce(strlen(gender), 0) <= 1
  AND coalesce(strlen(level), 0) <= 4
"""

SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND strlen(song_id) <= 20
  AND strlen(artist_id) <= 20 AND coalesce(strlen(title), 0) <= 200
"""

ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
WHERE artist_id IS NOT NULL AND strlen(artist_id) <= 20
  AND coalesce(strlen(artist_name), 0) <= 200 AND coalesce(strlen(artist_location), 0) <= 200
"""

TIME_SQL = """
WITH s AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time
           FROM listen_events WHERE ts IS NOT NULL)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS VARCHAR) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM s
"""
