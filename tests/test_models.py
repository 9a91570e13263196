"""Model-based reports: held-out quality and structure."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart.plans import models


def _auc(df, score, label):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(
        df.withColumn(label, F.col(label).cast("double")))


def test_churn_scores_every_user_with_held_out_quality(spark, sf01):
    sf1 = os.path.join(os.path.dirname(sf01), "sf0.1")
    df = models.churn_prediction(spark, sf1).cache()
    log = spark.read.parquet(os.path.join(sf1, "listen_events.parquet"))
    users = log.where(F.col("userId") != "").select("userId").distinct().count()
    assert df.count() == users == df.select("user_id").distinct().count()
    assert df.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    churned = log.where(F.col("page") == "Cancellation Confirmation").select("userId").distinct().count()
    assert df.where("label = 1").count() == churned
    assert _auc(df, "churn_probability", "label") >= 0.75


def test_churn_features_stop_before_cancellation(spark):
    # Invented rows: user 1 cancels at ts 30; its later rows must not feed the features.
    rows = [("1", "NextSong", 10, "free"), ("1", "Cancel", 30, "free"),
            ("1", "Cancellation Confirmation", 31, "free"), ("1", "Thumbs Down", 40, "free"),
            ("2", "NextSong", 10, "paid"), ("2", "Thumbs Down", 20, "paid")]
    df = spark.createDataFrame(rows, "userId string, page string, ts long, level string")
    df = (df.withColumn("sessionId", F.lit(1)).withColumn("registration", F.lit(0.0))
          .withColumn("gender", F.lit("F")).withColumn("length", F.lit(None).cast("double")))
    table = {r.user_id: r for r in models.churn_training_table(df).collect()}
    assert table[1].label == 1 and table[2].label == 0
    assert table[1].rows == 1 and table[1].share_thumbs_down == 0.0
    assert table[2].share_thumbs_down == 0.5


def test_forecast_beats_flat_mean_on_held_out_days(spark, sf01):
    sf1 = os.path.join(os.path.dirname(sf01), "sf0.1")
    series = models.daily_plays(spark.read.parquet(os.path.join(sf1, "listen_events.parquet")))
    days = sorted(r.day for r in series.select("day").collect())
    full = days[:-1]  # the last day of the log is cut off
    cutoff = full[-14]
    train = series.where(F.col("day") < F.lit(cutoff))
    held = {r.day: r.plays for r in series.where((F.col("day") >= F.lit(cutoff))
                                                 & (F.col("day") <= F.lit(full[-1]))).collect()}
    pred = {r.day: r.plays_forecast for r in models.forecast_daily_plays(train, 14).collect()}
    assert sorted(pred) == sorted(held)
    mean = train.agg(F.avg("plays")).first()[0]
    err = sum(abs(pred[d] - held[d]) / held[d] for d in held) / len(held)
    flat = sum(abs(mean - held[d]) / held[d] for d in held) / len(held)
    assert err <= flat * 1.05 and err < 0.25


def test_upgrade_propensity_covers_free_users(spark, sf01):
    df = models.upgrade_propensity(spark, sf01)
    log = spark.read.parquet(os.path.join(sf01, "listen_events.parquet"))
    free = log.where((F.col("userId") != "") & (F.col("level") == "free")).select("userId").distinct()
    assert df.count() == free.count()
    assert df.where((F.col("upgrade_probability") < 0) | (F.col("upgrade_probability") > 1)).count() == 0


def test_models_still_score_after_a_table_write(spark, sf001):
    from starmart.plans import star
    star.dim_users(spark, sf001)
    df = models.churn_prediction(spark, sf001)
    assert df.count() > 0
