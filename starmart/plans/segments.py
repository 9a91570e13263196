"""Listeners grouped by their habits.

Four measures per user are scaled alike and grouped by k-means.  Groupings from several starts are
compared, since one start can end in a poor one.  The scaling and the segments' means are stored, so that
users who come later can be placed without grouping everybody anew.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import parse_user_id
from starmart.functions.time import utc_date_of
from starmart.operators.matching import PLAY_PAGE
from starmart.plans.listening import log
from starmart.session import fresh_folder

SEGMENTS = 5
STARTS = 6
MEASURES = ["plays_per_day", "artist_variety", "paid_share", "likes_per_play"]


def listening_habits(events: DataFrame) -> DataFrame:
    """The four measures of every user with a play; exact repeats count once."""
    play = F.col("page") == F.lit(PLAY_PAGE)
    plays = F.count_if(play)
    return events.where("userId <> ''").distinct().groupBy("userId").agg(
        plays.alias("plays"), F.countDistinct(utc_date_of("ts")).alias("days"), F.countDistinct(F.when(play, F.col("artist"))).alias("artists"),
        F.count_if(play & (F.col("level") == "paid")).alias("paid"), F.count_if(F.col("page") == "Thumbs Up").alias("likes"),
    ).where("plays > 0").select(
        parse_user_id("userId").alias("user_id"), (F.col("plays") / F.col("days")).alias("plays_per_day"),
        *[(F.col(c) / F.col("plays")).alias(name) for c, name in zip(("artists", "paid", "likes"), MEASURES[1:])])


def place(users: DataFrame, folder: str) -> DataFrame:
    """Users with the ``segment`` they are closest to, by the scaling and means stored in ``folder``."""
    scaling = users.sparkSession.read.parquet(f"{folder}/scaling").first()
    return KMeansModel.load(f"{folder}/means").setPredictionCol("segment").transform(_scaled(users, scaling)).select(*users.columns, "segment")


def _scaled(users: DataFrame, scaling) -> DataFrame:
    scaled = {f"_{m}": (F.col(m) - scaling[f"{m}_mean"]) / scaling[f"{m}_spread"] if scaling[f"{m}_spread"] else F.lit(0.0) for m in MEASURES}
    return VectorAssembler(inputCols=list(scaled), outputCol="features").transform(users.withColumns(scaled))


def learn_segments(users: DataFrame, folder: str, k: int = SEGMENTS, starts: int = STARTS) -> None:
    """Group the users and store the scaling and the segments' means in ``folder``."""
    scaling = users.agg(*[f(m).alias(f"{m}_{name}") for m in MEASURES for name, f in (("mean", F.avg), ("spread", F.stddev_pop))])
    scaling.write.parquet(f"{folder}/scaling")
    points = _scaled(users, users.sparkSession.read.parquet(f"{folder}/scaling").first()).select("features").cache()
    # by rows: the solver by blocks fails when fewer than k users differ
    models = [KMeans(k=k, seed=seed, maxIter=50, solver="row").fit(points) for seed in range(starts)]
    min(models, key=lambda m: m.summary.trainingCost).write().save(f"{folder}/means")
    points.unpersist()


def listener_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listener's habits and which of five segments they belong to."""
    folder = fresh_folder(spark, "segments")
    listening_habits(log(spark, source_dir)).write.parquet(f"{folder}/users")
    users = spark.read.parquet(f"{folder}/users")
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    learn_segments(users, folder)
    return place(users, folder)


LISTENING_HABITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM listen_events WHERE userId <> ''),
n AS (SELECT userId, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS days,
             count(DISTINCT artist) FILTER (WHERE page = 'NextSong') AS artists,
             count(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid, count(*) FILTER (WHERE page = 'Thumbs Up') AS likes
      FROM e GROUP BY userId)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, plays / days AS plays_per_day, artists / plays AS artist_variety,
       paid / plays AS paid_share, likes / plays AS likes_per_play
FROM n WHERE plays > 0
"""
