"""Listening reports over the activity log and the star schema.

Conventions shared by the reports:

* a *play* is a log row whose page is exactly ``NextSong``;
* where a report says exact repeats count once, rows are deduplicated over
  every column (re-delivered records are byte-identical);
* a *listener* is a non-empty ``userId``;
* days, hours and weekdays are taken from ``ts`` in UTC, whatever file the
  record arrived in.

All reports are hash aggregates with map-side partial aggregation, so a hot
user or song is combined inside each task before the shuffle.  Distinct
counts (listeners) are planned by Spark as a two-level aggregate over
(group, user), which also pre-aggregates per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import listener_id, os_family, parse_user_id, state_code
from starmart.functions.time import epoch_ms_to_timestamp, hour_of, utc_date_of
from starmart.operators.matching import PLAY_PAGE
from starmart.operators.repeats import distinct_rows
from starmart.sources.tables import read_table


def log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "listen_events")


def plays_of(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def distinct_plays(events: DataFrame, *columns: str) -> DataFrame:
    """``columns`` (default: all) of the plays, with exact repeats removed (all columns compared, NULLs equal)."""
    return distinct_rows(plays_of(events), list(columns or events.columns))


def _listeners() -> F.Column:
    return F.countDistinct(listener_id("userId")).alias("listeners")


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of
    at most k rows per task, so no task ever sorts the whole input.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col),
                       *best.columns)


# ---- daily, hourly and weekly shapes -----------------------------------------

def daily_plays_and_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day: plays, paid-level plays, listeners and seconds listened."""
    p = distinct_plays(log(spark, source_dir), "ts", "level", "userId", "length")
    return (p.groupBy(utc_date_of("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_if(F.col("level") == "paid").alias("paid_plays"),
                 _listeners(),
                 F.sum("length").alias("seconds")))


DAILY_PLAYS_AND_LISTENERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       sum(length) AS seconds
FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong')
GROUP BY 1
"""


def plays_by_hour_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per UTC hour of day."""
    p = distinct_plays(log(spark, source_dir), "ts", "userId")
    return (p.groupBy(hour_of("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"), _listeners()))


PLAYS_BY_HOUR_OF_DAY_SQL = """
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong')
GROUP BY 1
"""


def plays_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per UTC day of week, 0 = Sunday."""
    p = distinct_plays(log(spark, source_dir), "ts", "userId")
    wd = (F.dayofweek(epoch_ms_to_timestamp("ts")) - 1).cast("int")
    return p.groupBy(wd.alias("weekday")).agg(F.count(F.lit(1)).alias("plays"), _listeners())


PLAYS_BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(make_timestamp(ts * 1000)) AS INTEGER) AS weekday, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong')
GROUP BY 1
"""


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC calendar month: users with any row, and those who played a song."""
    e = log(spark, source_dir).where(F.col("userId") != "")
    month = F.trunc(utc_date_of("ts"), "month")
    return (e.groupBy(month.alias("month"))
            .agg(F.countDistinct("userId").alias("active_users"),
                 F.countDistinct(F.when(F.col("page") == PLAY_PAGE, F.col("userId")))
                 .alias("listening_users")))


MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month,
       count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN userId END) AS listening_users
FROM listen_events WHERE userId <> ''
GROUP BY 1
"""


def new_vs_returning_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: listeners playing for the first time, and those who had played before.

    Plays are first reduced to distinct (user, day) pairs; the first play day
    per user is an aggregate over those pairs, joined back on the user.
    """
    p = plays_of(log(spark, source_dir)).where(F.col("userId") != "")
    user_days = p.select("userId", utc_date_of("ts").alias("day")).distinct()
    first = user_days.groupBy("userId").agg(F.min("day").alias("first_day"))
    return (user_days.join(first, "userId")
            .groupBy("day")
            .agg(F.count_if(F.col("day") == F.col("first_day")).alias("new_listeners"),
                 F.count_if(F.col("day") > F.col("first_day")).alias("returning_listeners")))


NEW_VS_RETURNING_LISTENERS_SQL = """
WITH d AS (SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS day
           FROM listen_events WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT userId, min(day) AS first_day FROM d GROUP BY userId)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_listeners,
       count(*) FILTER (WHERE day > first_day) AS returning_listeners
FROM d JOIN f USING (userId) GROUP BY day
"""


# ---- who and where -----------------------------------------------------------

def listening_seconds_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signed-in user: plays, seconds listened, first and last play time."""
    p = distinct_plays(log(spark, source_dir), "userId", "ts", "length").where(F.col("userId") != "")
    return (p.groupBy(parse_user_id("userId").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("plays"), F.sum("length").alias("seconds"),
                 F.min("ts").alias("_first"), F.max("ts").alias("_last"))
            .select("user_id", "plays", "seconds",
                    epoch_ms_to_timestamp("_first").alias("first_play"),
                    epoch_ms_to_timestamp("_last").alias("last_play")))


LISTENING_SECONDS_PER_USER_SQL = """
SELECT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
       count(*) AS plays, sum(length) AS seconds,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play
FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND userId <> '')
GROUP BY 1
"""


def plays_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per state code of the user's location (NULL kept)."""
    p = distinct_plays(log(spark, source_dir), "location", "userId")
    return (p.groupBy(state_code("location").alias("state"))
            .agg(F.count(F.lit(1)).alias("plays"), _listeners()))


PLAYS_BY_STATE_SQL = """
SELECT CASE WHEN strpos(location, ', ') > 0
            THEN regexp_extract(location, '^.*, (.*)$', 1) END AS state,
       count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong')
GROUP BY 1
"""


def plays_by_user_agent_os(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per operating-system family of the client agent."""
    p = distinct_plays(log(spark, source_dir), "userAgent", "userId")
    return (p.groupBy(os_family("userAgent").alias("os_family"))
            .agg(F.count(F.lit(1)).alias("plays"), _listeners()))


PLAYS_BY_USER_AGENT_OS_SQL = """
SELECT CASE WHEN userAgent IS NULL THEN 'Unknown'
            WHEN strpos(userAgent, 'iPhone') > 0 THEN 'iPhone'
            WHEN strpos(userAgent, 'Macintosh') > 0 THEN 'Mac'
            WHEN strpos(userAgent, 'Windows') > 0 THEN 'Windows'
            WHEN strpos(userAgent, 'Linux') > 0 THEN 'Linux'
            ELSE 'Other' END AS os_family,
       count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong')
GROUP BY 1
"""


def top_users_by_events(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k users (``''`` included) with the most log rows and their share of all rows."""
    e = log(spark, source_dir)
    total = e.select(F.count(F.lit(1))).scalar()
    per_user = e.groupBy("userId").agg(F.count(F.lit(1)).alias("rows"))
    ranked = top_k(per_user, k, [F.desc("rows"), F.asc("userId")])
    return ranked.select("rank", "userId", "rows", (F.col("rows") / total).alias("share"))


TOP_USERS_BY_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, userId) AS INTEGER) AS rank, userId, rows,
       rows / (SELECT count(*) FROM listen_events) AS share
FROM (SELECT userId, count(*) AS rows FROM listen_events GROUP BY userId)
ORDER BY rows DESC, userId LIMIT 20
"""


def error_rate_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day: all rows, 404 errors, 307 redirects and the error rate."""
    e = log(spark, source_dir)
    return (e.groupBy(utc_date_of("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("status") == 404).alias("errors"),
                 F.count_if(F.col("status") == 307).alias("redirects"))
            .withColumn("error_rate", F.col("errors") / F.col("events")))


ERROR_RATE_BY_DAY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE status = 404) AS errors,
       count(*) FILTER (WHERE status = 307) AS redirects,
       count(*) FILTER (WHERE status = 404) / count(*) AS error_rate
FROM listen_events GROUP BY 1
"""
