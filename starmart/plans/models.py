"""Predictive reports: churn and upgrade propensity per user, and a plays forecast.

Features are per-user aggregates of the log computed with one hash
aggregate (conditional counts per page, active days, sessions, span,
paid share), so feature extraction scales like any other report and a very
active user is combined map-side.  Models are Spark ML pipelines trained on
the per-user table, which has one row per user, not per event.

Each user's score comes from a model that never saw that user's label:
users are split into folds by a hash of their id, and each fold is scored
by a model trained on the other folds (cross-fitting).  A final model
trained on every user is saved below the checkpoint root for scoring new
users.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import parse_user_id
from starmart.functions.time import utc_date_of
from starmart.plans.listening import distinct_plays, log
from starmart.session import checkpoint_root, fresh_folder

FOLDS = 5
DAY_MS = 86_400_000

# Pages whose share of a user's activity describes how they use the app.
BEHAVIOUR_PAGES = (
    "NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
    "Error", "Help", "Settings", "Save Settings", "Home", "About", "Logout", "Upgrade",
    "Downgrade", "Submit Downgrade",
)


def _feature_name(page: str) -> str:
    return "share_" + page.lower().replace(" ", "_")


def user_features(rows: DataFrame, pages=BEHAVIOUR_PAGES) -> DataFrame:
    """One row per user_id of numeric features from its log rows."""
    n = F.count(F.lit(1))
    aggs = [n.alias("rows"),
            F.countDistinct(utc_date_of("ts")).alias("active_days"),
            F.countDistinct("sessionId").alias("sessions"),
            ((F.max("ts") - F.min("ts")) / F.lit(DAY_MS)).alias("span_days"),
            (F.count_if(F.col("level") == "paid") / n).alias("paid_share"),
            ((F.max("ts") - F.min("registration")) / F.lit(DAY_MS)).alias("tenure_days"),
            F.max((F.col("gender") == "M").cast("double")).alias("male"),
            F.avg("length").alias("avg_length")]
    aggs += [(F.count_if(F.col("page") == p) / n).alias(_feature_name(p)) for p in pages]
    feats = rows.groupBy("user_id").agg(*aggs)
    derived = {
        "rows_per_day": F.col("rows") / F.greatest(F.col("active_days"), F.lit(1)),
        "rows_per_session": F.col("rows") / F.greatest(F.col("sessions"), F.lit(1)),
        "log_rows": F.log1p("rows"),
    }
    for name, expr in derived.items():
        feats = feats.withColumn(name, expr)
    return feats.na.fill(0.0)


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in ("user_id", "label")]


def _pipeline(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.05,
                           elasticNetParam=0.0, maxIter=60, tol=1e-5),
    ])


def cross_fitted_scores(table: DataFrame, folds: int = FOLDS, seed: int = 7) -> DataFrame:
    """``probability`` for every user from a model trained without that user's fold.

    ``table`` has ``user_id``, ``label`` and numeric features; it has one row
    per user, so the loop is over folds, not data.
    """
    features = feature_columns(table)
    fold = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(folds))
    table = table.withColumn("_fold", fold).cache()
    scored = None
    for k in range(folds):
        train = table.where(F.col("_fold") != k)
        test = table.where(F.col("_fold") == k)
        if train.select("label").distinct().count() < 2:
            part = test.select("user_id", "label",
                               F.lit(float(train.agg(F.avg("label")).first()[0] or 0.0)).alias("probability"))
        else:
            model = _pipeline(features).fit(train)
            part = model.transform(test).select(
                "user_id", "label", vector_to_array("probability")[1].alias("probability"))
        scored = part if scored is None else scored.unionByName(part)
    table.unpersist()
    return scored


def fit_and_save(table: DataFrame, path: str) -> PipelineModel | None:
    """Train on every user and save the model for scoring new users."""
    if table.select("label").distinct().count() < 2:
        return None
    model = _pipeline(feature_columns(table)).fit(table)
    model.write().overwrite().save(path)
    return model


# ---- churn ---------------------------------------------------------------------

CANCEL_PAGES = ("Cancel", "Cancellation Confirmation")


def churn_training_table(events: DataFrame) -> DataFrame:
    """Per user: label (confirmed a cancellation) and features from rows before any cancel step."""
    e = events.where(F.col("userId") != "").withColumn("user_id", parse_user_id("userId"))
    is_cancel = F.col("page").isin(*CANCEL_PAGES)
    per_user = e.groupBy("user_id").agg(
        F.max((F.col("page") == "Cancellation Confirmation").cast("int")).alias("label"),
        F.min(F.when(is_cancel, F.col("ts"))).alias("_cut"))
    before = (e.join(per_user.select("user_id", "_cut"), "user_id")
              .where((F.col("_cut").isNull() | (F.col("ts") < F.col("_cut"))) & ~is_cancel))
    feats = user_features(before)
    return per_user.select("user_id", "label").join(feats, "user_id", "left").na.fill(0.0)


def churn_prediction(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Per user: whether they cancelled, and a cross-fitted probability of cancelling."""
    folder = fresh_folder(spark, "churn")
    table = churn_training_table(log(spark, source_dir)).cache()
    scores = cross_fitted_scores(table)
    fit_and_save(table, model_path or f"{folder}/model")
    (scores.select(F.col("user_id").cast("int"), F.col("label").cast("int"),
                   F.col("probability").alias("churn_probability"))
     .write.parquet(f"{folder}/scores"))
    table.unpersist()
    return spark.read.parquet(f"{folder}/scores")


# ---- upgrade propensity -----------------------------------------------------------

def upgrade_training_table(events: DataFrame) -> DataFrame:
    """Per user seen on the free level: label (submitted an upgrade afterwards) and
    features from their free-level rows before the first such upgrade."""
    e = events.where(F.col("userId") != "").withColumn("user_id", parse_user_id("userId"))
    free_users = e.where(F.col("level") == "free").groupBy("user_id").agg(F.min("ts").alias("_free_from"))
    upgrades = (e.where(F.col("page") == "Submit Upgrade").join(free_users, "user_id")
                .where(F.col("ts") > F.col("_free_from"))
                .groupBy("user_id").agg(F.min("ts").alias("_first_sub")))
    labelled = free_users.join(upgrades, "user_id", "left").select(
        "user_id", "_first_sub", F.col("_first_sub").isNotNull().cast("int").alias("label"))
    before = (e.where(F.col("level") == "free")
              .join(labelled.select("user_id", "_first_sub"), "user_id")
              .where((F.col("_first_sub").isNull() | (F.col("ts") < F.col("_first_sub")))
                     & (F.col("page") != "Submit Upgrade")))
    feats = user_features(before)
    return labelled.select("user_id", "label").join(feats, "user_id", "left").na.fill(0.0)


def upgrade_propensity(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Free-level users ranked by a cross-fitted probability of submitting an upgrade."""
    folder = fresh_folder(spark, "upgrade")
    table = upgrade_training_table(log(spark, source_dir)).cache()
    scores = cross_fitted_scores(table)
    fit_and_save(table, model_path or f"{folder}/model")
    (scores.select(F.col("user_id").cast("int"), F.col("label").cast("int").alias("upgraded"),
                   F.col("probability").alias("upgrade_probability"))
     .write.parquet(f"{folder}/scores"))
    table.unpersist()
    return spark.read.parquet(f"{folder}/scores")


# ---- plays forecast -----------------------------------------------------------------

def daily_plays(events: DataFrame) -> DataFrame:
    return distinct_plays(events, "ts").groupBy(utc_date_of("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("plays"))


def _calendar_features(day_col: str, origin) -> list:
    idx = F.datediff(F.col(day_col), origin).cast("double")
    dow = F.dayofweek(F.col(day_col))
    return [idx.alias("t")] + [(dow == d).cast("double").alias(f"dow{d}") for d in range(1, 7)]


def forecast_daily_plays(series: DataFrame, horizon: int = 14, skip_last_day: bool = False) -> DataFrame:
    """Linear trend plus day-of-week effects fitted to a daily series, ``horizon`` days ahead.

    Set ``skip_last_day`` when the log stops within its last day; the fit then
    leaves that day out.
    """
    stats = series.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    fit_rows = series
    if skip_last_day:
        fit_rows = series.join(stats.select("last"), series["day"] == F.col("last"), "left_anti")
    origin = F.lit(stats.first()["first"])
    feats = [f"dow{d}" for d in range(1, 7)] + ["t"]
    train = fit_rows.select("day", "plays", *_calendar_features("day", origin))
    model = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="_x"),
                             LinearRegression(featuresCol="_x", labelCol="plays")]).fit(train)
    future = stats.select(F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon)))
                          .alias("day"))
    future = future.select("day", *_calendar_features("day", origin))
    return model.transform(future).select(
        "day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("plays_forecast"))


def daily_plays_forecast(spark: SparkSession, source_dir: str, horizon: int = 14) -> DataFrame:
    """Forecast of daily plays for the ``horizon`` days after the log ends."""
    checkpoint_root(spark)
    # The fit reads the series several times; it has one row per day and is stored once.
    return forecast_daily_plays(daily_plays(log(spark, source_dir)).checkpoint(), horizon)
