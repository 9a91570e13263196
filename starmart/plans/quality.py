"""Data-quality reports on the landed log and catalogue and on star candidates.

Each report is one pass of hash aggregation; none collects rows to the
driver.  Constraint reports look at the rows the star builders produce
before anything is set aside, so they show what the checked writes will
quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import parse_user_id
from starmart.functions.time import utc_date_of
from starmart.operators.constraints import (enforce, key_violations, length_violations,
                                            null_violations)
from starmart.plans import star
from starmart.plans.listening import log
from starmart.spec import ARTISTS, SONGPLAYS, SONGS, STAR_SPECS, TIME, USERS


def staging_events_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of the log: rows, NULLs, empty strings and distinct non-NULL values.

    The table is unpivoted to (column, value) pairs and counted per pair, so
    one shuffle of partial counts serves every column, and a common value is
    combined inside each task.  Values are compared as text: exact for text
    and integers, and doubles with -0.0 folded into 0.0 as Spark's own
    distinct does.
    """
    e = log(spark, source_dir)
    items = []
    for f in e.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        items.append(F.struct(F.lit(f.name).alias("column_name"), c.cast("string").alias("v"),
                              F.lit(isinstance(f.dataType, T.StringType)).alias("text")))
    pairs = e.select(F.explode(F.array(*items)).alias("x")).select("x.*")
    per_value = pairs.groupBy("column_name", "v", "text").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("text") & (F.col("v") == ""), F.col("n")).otherwise(0)).alias("empties"),
        F.count("v").alias("distinct_values"))


def staging_events_profile_sql(columns: list[tuple[str, bool]]) -> str:
    """DuckDB statement of the profile, given (column, is_text) pairs."""
    parts = []
    for name, is_text in columns:
        empties = f"count(*) FILTER (WHERE \"{name}\" = '')" if is_text else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE \"{name}\" IS NULL) AS nulls, "
            f"CAST({empties} AS BIGINT) AS empties, count(DISTINCT \"{name}\") AS distinct_values "
            f"FROM listen_events")
    return "\nUNION ALL\n".join(parts)


LOG_COLUMNS = [("source_file", True), ("artist", True), ("auth", True), ("firstName", True),
               ("gender", True), ("itemInSession", False), ("lastName", True), ("length", False),
               ("level", True), ("location", True), ("method", True), ("page", True),
               ("registration", False), ("sessionId", False), ("song", True), ("status", False),
               ("ts", False), ("userAgent", True), ("userId", True)]

STAGING_EVENTS_PROFILE_SQL = staging_events_profile_sql(LOG_COLUMNS)


def redelivered_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log files holding exactly repeated records, with rows, distinct rows and repeats.

    Exact repeats share their file, so counting each distinct row once per
    file is one aggregate over the whole row, then one per file.
    """
    e = log(spark, source_dir)
    per_row = e.groupBy(*e.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("source_file")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
            .where(F.col("repeated_rows") > 0))


REDELIVERED_RECORDS_SQL = """
WITH r AS (SELECT *, count(*) AS n FROM listen_events GROUP BY ALL)
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM r GROUP BY source_file HAVING sum(n) > count(*)
"""


def late_arriving_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file day: rows, rows whose event day is earlier, and the largest delay in days."""
    e = log(spark, source_dir)
    name = F.regexp_extract("source_file", r"([^/]*)$", 1)
    file_day = F.to_date(F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    days_late = F.datediff(F.col("file_day"), F.col("event_day"))
    return (e.select(file_day.alias("file_day"), utc_date_of("ts").alias("event_day"))
            .groupBy("file_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("event_day") < F.col("file_day")).alias("late_rows"),
                 F.greatest(F.max(days_late), F.lit(0)).cast("int").alias("max_days_late")))


LATE_ARRIVING_RECORDS_SQL = """
WITH d AS (SELECT CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1),
                                      '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_day,
                  CAST(make_timestamp(ts * 1000) AS DATE) AS event_day
           FROM listen_events)
SELECT file_day, count(*) AS rows, count(*) FILTER (WHERE event_day < file_day) AS late_rows,
       CAST(greatest(max(file_day - event_day), 0) AS INTEGER) AS max_days_late
FROM d GROUP BY file_day
"""


def users_with_conflicting_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """User ids whose name, gender or registration differ between records."""
    e = log(spark, source_dir).where(F.col("userId") != "")
    uid = parse_user_id("userId").alias("user_id")
    per_version = (e.groupBy(uid, "firstName", "lastName", "gender", "registration")
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (per_version.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows"))
            .where(F.col("versions") > 1))


USERS_WITH_CONFLICTING_PROFILES_SQL = """
WITH v AS (SELECT CASE WHEN regexp_full_match(userId, '[0-9]+')
                       THEN TRY_CAST(userId AS INTEGER) END AS user_id,
                  firstName, lastName, gender, registration, count(*) AS n
           FROM listen_events WHERE userId <> '' GROUP BY ALL)
SELECT user_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY user_id HAVING count(*) > 1
"""


def session_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions mixing users, or whose item numbers are not exactly 0..max without repeats.

    A session is sound when its distinct items number max_item + 1, its
    smallest item is 0, and it has as many rows as distinct items.
    """
    e = log(spark, source_dir).distinct()
    agg = (e.groupBy(F.col("sessionId").alias("session_id"))
           .agg(F.countDistinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users"),
                F.countDistinct("itemInSession").alias("items"),
                F.count(F.lit(1)).alias("rows"),
                F.max("itemInSession").alias("max_item"),
                F.min("itemInSession").alias("_min_item")))
    gapless = ((F.col("_min_item") == 0) & (F.col("items") == F.col("max_item") + 1)
               & (F.col("rows") == F.col("items")))
    return (agg.where((F.col("users") > 1) | ~F.coalesce(gapless, F.lit(False)))
            .select("session_id", "users", "items", "rows", "max_item"))


SESSION_INTEGRITY_CHECK_SQL = """
WITH a AS (SELECT sessionId AS session_id,
                  count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users,
                  count(DISTINCT itemInSession) AS items, count(*) AS rows,
                  max(itemInSession) AS max_item, min(itemInSession) AS min_item
           FROM (SELECT DISTINCT * FROM listen_events) GROUP BY 1)
SELECT session_id, users, items, rows, max_item FROM a
WHERE users > 1 OR NOT coalesce(min_item = 0 AND items = max_item + 1 AND rows = items, false)
"""


# ---- constraint reports over star candidates ---------------------------------

def _candidates(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    events, songs = star.landed_inputs(spark, source_dir)
    return {name: build(events, songs) for name, build in star.STAR_BUILDERS.items()}


def not_null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per required star column: candidate rows that would carry NULL into it."""
    cands = _candidates(spark, source_dir)
    parts = [null_violations(cands[spec.name], spec) for spec in STAR_SPECS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def varchar_limit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per limited star column: candidate rows over the limit in bytes and in characters."""
    cands = _candidates(spark, source_dir)
    parts = [length_violations(cands[spec.name], spec) for spec in STAR_SPECS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary-key values in the users and songs tables, reported not rejected."""
    events, catalogue = star.landed_inputs(spark, source_dir)
    users = key_violations(enforce(star.user_candidates(events), USERS), USERS).select(
        F.lit("users").alias("table_name"), F.col("user_id").cast("string").alias("key_value"),
        "occurrences")
    songs = key_violations(enforce(star.song_candidates(catalogue), SONGS), SONGS).select(
        F.lit("songs").alias("table_name"), F.col("song_id").alias("key_value"), "occurrences")
    return users.unionByName(songs)


_CANDIDATE_CTES = f"""
plays AS (
  SELECT make_timestamp((ts // 1000) * 1000000) AS start_time,
         CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
         firstName AS first_name, lastName AS last_name, gender, level,
         sessionId AS session_id, location, userAgent AS user_agent, artist, song
  FROM listen_events WHERE page = 'NextSong'),
sp AS (SELECT DISTINCT p.start_time, p.user_id, p.level, s.song_id, s.artist_id,
              p.session_id, p.location, p.user_agent
       FROM plays p JOIN song_records s ON p.artist = s.artist_name AND p.song = s.title),
u AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays),
so AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
ar AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
              artist_latitude AS latitude, artist_longitude AS longitude FROM song_records),
t AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time,
             CAST(month(make_timestamp((ts // 1000) * 1000000)) AS VARCHAR) AS month,
             CAST(dayofweek(make_timestamp((ts // 1000) * 1000000)) AS VARCHAR) AS weekday
      FROM listen_events)"""


def _null_sql(table, alias, col):
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS null_rows FROM {alias}")


NOT_NULL_REPORT_SQL = f"WITH {_CANDIDATE_CTES}\n" + "\nUNION ALL\n".join([
    _null_sql("songplays", "sp", "start_time"), _null_sql("songplays", "sp", "song_id"),
    _null_sql("songplays", "sp", "artist_id"), _null_sql("songplays", "sp", "session_id"),
    _null_sql("users", "u", "user_id"), _null_sql("songs", "so", "song_id"),
    _null_sql("songs", "so", "artist_id"), _null_sql("artists", "ar", "artist_id"),
    _null_sql("time", "t", "start_time"),
])


def _limit_sql(table, alias, col, n):
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, {n} AS \"limit\", "
            f"count(*) FILTER (WHERE strlen({col}) > {n}) AS over_bytes, "
            f"count(*) FILTER (WHERE length({col}) > {n}) AS over_chars FROM {alias}")


VARCHAR_LIMIT_REPORT_SQL = f"WITH {_CANDIDATE_CTES}\n" + "\nUNION ALL\n".join([
    _limit_sql("songplays", "sp", "level", 4), _limit_sql("songplays", "sp", "song_id", 20),
    _limit_sql("songplays", "sp", "artist_id", 20), _limit_sql("songplays", "sp", "location", 200),
    _limit_sql("users", "u", "first_name", 100), _limit_sql("users", "u", "last_name", 100),
    _limit_sql("users", "u", "gender", 1), _limit_sql("users", "u", "level", 4),
    _limit_sql("songs", "so", "song_id", 20), _limit_sql("songs", "so", "title", 200),
    _limit_sql("songs", "so", "artist_id", 20), _limit_sql("artists", "ar", "artist_id", 20),
    _limit_sql("artists", "ar", "name", 200), _limit_sql("artists", "ar", "location", 200),
    _limit_sql("time", "t", "month", 8), _limit_sql("time", "t", "weekday", 10),
])

PRIMARY_KEY_AUDIT_SQL = f"""
WITH {star.PLAYS_CTE_SQL},
users_t AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays
            WHERE user_id IS NOT NULL AND coalesce(strlen(first_name), 0) <= 100
              AND coalesce(strlen(last_name), 0) <= 100 AND coalesce(strlen(gender), 0) <= 1
              AND coalesce(strlen(level), 0) <= 4),
songs_t AS ({star.SONGS_SQL})
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM users_t GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*) FROM songs_t GROUP BY song_id HAVING count(*) > 1
"""


# ---- star closure and load health ------------------------------------------------

def star_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact-to-dimension link: fact rows, and those with no partner row in the dimension.

    A star is closed when every link has zero orphans.  Users are matched on
    (user_id, level), because a user can hold a free and a paid row; a NULL
    user_id matches a NULL user_id.  The fact total is a scalar subquery.
    """
    cands = _candidates(spark, source_dir)
    fact = enforce(cands["songplays"], SONGPLAYS)
    links = [
        ("users", enforce(cands["users"], USERS).select("user_id", "level").distinct(),
         ["user_id", "level"]),
        ("songs", enforce(cands["songs"], SONGS).select("song_id").distinct(), ["song_id"]),
        ("artists", enforce(cands["artists"], ARTISTS).select("artist_id").distinct(),
         ["artist_id"]),
        ("time", enforce(cands["time"], TIME).select("start_time"), ["start_time"]),
    ]
    total = fact.select(F.count(F.lit(1))).scalar()
    parts = []
    for name, dim, keys in links:
        cond = None
        for k in keys:
            part = fact[k].eqNullSafe(dim[k])
            cond = part if cond is None else cond & part
        orphans = fact.join(dim, cond, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))
                     .select(F.lit(f"songplays->{name}").alias("link"),
                             total.alias("fact_rows"), "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAR_INTEGRITY_REPORT_SQL = f"""
WITH sp AS ({star.SONGPLAYS_SQL}), u AS ({star.USERS_SQL}), so AS ({star.SONGS_SQL}),
ar AS ({star.ARTISTS_SQL}), t AS ({star.TIME_SQL})
SELECT 'songplays->users' AS link, (SELECT count(*) FROM sp) AS fact_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.user_id IS NOT DISTINCT FROM sp.user_id
                                           AND u.level IS NOT DISTINCT FROM sp.level)) AS orphan_rows
FROM sp
UNION ALL
SELECT 'songplays->songs', (SELECT count(*) FROM sp),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM so WHERE so.song_id = sp.song_id)) FROM sp
UNION ALL
SELECT 'songplays->artists', (SELECT count(*) FROM sp),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ar WHERE ar.artist_id = sp.artist_id)) FROM sp
UNION ALL
SELECT 'songplays->time', (SELECT count(*) FROM sp),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.start_time = sp.start_time)) FROM sp
"""


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staging table, problem and column: files and records the raw loads would set aside."""
    from starmart.sources.json_load import catalogue_outcome, event_log_outcome, problems_of
    from starmart.sources.tables import read_table as read
    logs = problems_of(event_log_outcome(read(spark, source_dir, "log_files"),
                                         read(spark, source_dir, "log_jsonpaths")))
    songs = problems_of(catalogue_outcome(read(spark, source_dir, "song_files")))
    both = (logs.withColumn("table_name", F.lit("staging_events"))
            .unionByName(songs.withColumn("table_name", F.lit("staging_songs"))))
    return (both.groupBy("table_name", "problem", "column_name")
            .agg(F.countDistinct("file_path").alias("files"),
                 F.count(F.col("record_index")).alias("records")))
