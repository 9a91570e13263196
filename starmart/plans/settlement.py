"""Plays matched to one catalogue song each, and what is settled with them: payouts and weekly charts.

The songplays fact repeats a play for every song that shares its artist and title.  Here each play
takes the song whose duration is closest to the length played, so that counts and money add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.time import start_time_of
from starmart.operators.sequence import with_last_before
from starmart.plans.listening import distinct_plays, log
from starmart.session import fresh_folder
from starmart.sources.tables import read_table, staged_events_view
from starmart.spec import SONGPLAYS, TableSpec, _c
from starmart.warehouse import Warehouse

#: Songplays without rules: a play stays whatever it lacks.
RESOLVED_SONGPLAYS = TableSpec(
    "resolved_songplays", tuple(_c(c.name, c.dtype) for c in SONGPLAYS.columns), identity="songplay_id")
#: What a paying user pays for a month.
FEE = 1.0
CHART_SIZE = 100


def closest_songs(wanted: DataFrame, songs: DataFrame) -> DataFrame:
    """Per distinct (``artist``, ``song``, ``length``) the ``song_id`` and ``artist_id`` of the catalogue song closest in duration.

    Ties, and all songs if the length is NULL, go to the smallest ids.  Lengths and durations of a title
    are put in one order, in which each length looks at its neighbours on both sides: the work grows
    with the rows, also where a title has many songs and many lengths.
    """
    keys = ["artist", "song"]
    wanted = wanted.select(*keys, "length").where("artist IS NOT NULL AND song IS NOT NULL").distinct()
    known = songs.groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song"), F.col("duration").alias("length")).agg(
        F.min(F.struct("song_id", "artist_id")).alias("ids"))
    first = known.groupBy(*keys).agg(F.min("ids").alias("first"))
    line = wanted.where("length IS NOT NULL").withColumn("found", F.lit(None).cast(
        "struct<duration: double, ids: struct<song_id: string, artist_id: string>>")).unionByName(
        known.where("length IS NOT NULL").select(*keys, "length", F.struct(F.col("length").alias("duration"), "ids").alias("found")))
    # a duration equal to the length counts as below it
    below = with_last_before(line, keys, [F.asc("length"), F.col("found").isNull()], "found", "length", "below", 60)
    both = with_last_before(below.withColumn("back", -F.col("length")), keys, [F.asc("back"), F.col("found").isNull()],
                            "found", "back", "above", 60).where("found IS NULL")

    def choice(side: str) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col("length") - F.col(side)["duration"]).alias("off"), F.col(side)["ids"].alias("ids")))

    closest = both.select(*keys, "length", F.least(choice("below"), choice("above"))["ids"].alias("ids"))
    unknown = wanted.where("length IS NULL").join(first, keys).select(*keys, "length", F.col("first").alias("ids"))
    return closest.where("ids IS NOT NULL").unionByName(unknown).select(*keys, "length", "ids.*")


def resolved_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every distinct play once, with the ids of its song, or NULL if the catalogue lacks it."""
    plays = staged_events_view(distinct_plays(events))
    found = closest_songs(plays, songs).select(
        F.col("artist").alias("a"), F.col("song").alias("s"), F.col("length").alias("l"), "song_id", "artist_id")
    return plays.join(found, (F.col("artist") == F.col("a")) & (F.col("song") == F.col("s")) & F.col("length").eqNullSafe(F.col("l")), "left").select(
        start_time_of("ts").alias("start_time"), "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent")


def _resolved(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolved_plays(log(spark, source_dir), read_table(spark, source_dir, "song_records"))


def resolve_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stored fact table with one row per play, matched to the catalogue song that fits best."""
    store = Warehouse(spark, fresh_folder(spark, "resolved"))
    store.append(RESOLVED_SONGPLAYS, _resolved(spark, source_dir))
    return store.table(RESOLVED_SONGPLAYS)


def payouts(plays: DataFrame, fee: float = FEE) -> DataFrame:
    """Per month and artist the part of the users' fees due: each paying user's fee, split evenly over their plays."""
    month = F.to_date(F.trunc("start_time", "month")).alias("month")
    own = plays.where("level = 'paid' AND user_id IS NOT NULL").groupBy(month, "user_id", "artist_id").agg(F.count("*").alias("plays"))
    part = F.lit(fee) * F.col("plays") / F.sum("plays").over(Window.partitionBy("month", "user_id"))
    return own.withColumn("part", part).groupBy("month", "artist_id").agg(
        F.count("*").alias("payers"), F.sum("plays").alias("plays"), F.sum("part").alias("amount"))


def monthly_artist_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Royalties: every paying user's monthly fee, divided among the artists they played."""
    return payouts(_resolved(spark, source_dir))


def weekly_charts(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Each week's most played songs, with their place the week before, their best place and weeks so far."""
    week = F.to_date(F.date_trunc("week", "start_time")).alias("week")
    counts = plays.where("song_id IS NOT NULL").groupBy(week, "song_id").agg(F.count("*").alias("plays"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("plays"), "song_id"))
    charts = counts.withColumn("rank", place).where(F.col("rank") <= size)
    earlier = Window.partitionBy("song_id").orderBy("week")
    so_far = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return charts.select(
        "week", "rank", "song_id", "plays",
        F.when(F.datediff("week", F.lag("week").over(earlier)) == 7, F.lag("rank").over(earlier)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("best_rank"), F.count("*").over(so_far).alias("weeks_on_chart"))


def weekly_song_charts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most played songs of every week and how they rise and fall."""
    return weekly_charts(_resolved(spark, source_dir))


_RESOLVED = """
WITH p AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong')),
r AS (
  SELECT make_timestamp((ts // 1000) * 1000000) AS start_time,
         CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id, level,
         song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent
  FROM p LEFT JOIN song_records s ON artist_name = artist AND title = song
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY abs(length - duration), song_id, artist_id) = 1)
"""
RESOLVE_SONGPLAYS_SQL = f"{_RESOLVED} SELECT row_number() OVER () - 1 AS songplay_id, * FROM r"
MONTHLY_ARTIST_PAYOUTS_SQL = f"""{_RESOLVED},
m AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id, artist_id FROM r WHERE level = 'paid' AND user_id IS NOT NULL),
n AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY month, user_id) AS part FROM m)
SELECT month, artist_id, count(DISTINCT user_id) AS payers, count(*) AS plays, sum(part) AS amount FROM n GROUP BY month, artist_id
"""
WEEKLY_SONG_CHARTS_SQL = f"""{_RESOLVED},
n AS (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week, song_id, count(*) AS plays FROM r WHERE song_id IS NOT NULL GROUP BY ALL),
c AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY plays DESC, song_id) AS rank FROM n QUALIFY rank <= 100)
SELECT week, rank, song_id, plays,
       (SELECT any_value(b.rank) FROM c b WHERE b.song_id = c.song_id AND b.week = c.week - 7) AS previous_rank,
       (SELECT min(b.rank) FROM c b WHERE b.song_id = c.song_id AND b.week <= c.week) AS best_rank,
       (SELECT count(*) FROM c b WHERE b.song_id = c.song_id AND b.week <= c.week) AS weeks_on_chart
FROM c
"""
