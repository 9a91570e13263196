"""Removing the personal details of users from the stored star tables.

Plays stay countable: the fact keeps every row and its id, and loses only what tells where and on
what device the user listened.  The users table keeps which levels an account had.  Both tables are
stored anew, and the versions that still held the details are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import parse_user_id
from starmart.plans import star
from starmart.plans.jobs import load_star_into
from starmart.session import fresh_folder
from starmart.sources.tables import read_table
from starmart.spec import SONGPLAYS, USERS
from starmart.warehouse import Warehouse

CANCELLED_PAGE = "Cancellation Confirmation"


def cancelled_users(listen_events: DataFrame) -> DataFrame:
    """``user_id`` of everyone whose cancellation the log confirms."""
    return (listen_events.where(F.col("page") == CANCELLED_PAGE).select(parse_user_id("userId").alias("user_id"))
            .where("user_id IS NOT NULL").distinct())


def erase_users(wh: Warehouse, users: DataFrame) -> list[str]:
    """Erase the details of ``users`` (``user_id``) from songplays and users.

    Erasing the same users again changes nothing.  Returns the folders of
    versions from earlier sessions, which may still hold the details.
    """
    erased = users.select(F.col("user_id").alias("erased_id")).where("erased_id IS NOT NULL").distinct()

    def blank(plays: DataFrame) -> DataFrame:
        keeps = F.col("erased_id").isNull()
        return plays.join(erased, F.col("user_id") == F.col("erased_id"), "left").withColumns(
            {c: F.when(keeps, F.col(c)) for c in ("location", "user_agent", "detail")})

    def others(profiles: DataFrame) -> DataFrame:
        return profiles.join(erased, F.col("user_id") == F.col("erased_id"), "left_anti")

    wh.rewrite(SONGPLAYS, blank)
    levels = (wh.table(USERS).join(erased, F.col("user_id") == F.col("erased_id"), "left_semi")
              .select("user_id", "level").distinct())
    wh.rewrite(USERS, others, added=levels, columns=["user_id", "level"])
    return wh.remove_earlier_versions(SONGPLAYS) + wh.remove_earlier_versions(USERS)


def erase_cancelled_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The songplays table after the details of cancelled users were erased."""
    wh = Warehouse(spark, fresh_folder(spark, "erasure"))
    load_star_into(wh, *star.landed_inputs(spark, source_dir), tables=("songplays", "users"))
    erase_users(wh, cancelled_users(read_table(spark, source_dir, "listen_events")))
    return wh.table(SONGPLAYS)


ERASE_CANCELLED_USERS_SQL = f"""
WITH facts AS ({star.SONGPLAYS_SQL}),
cancelled AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id FROM listen_events
  WHERE page = '{CANCELLED_PAGE}' AND regexp_full_match(userId, '[0-9]+'))
SELECT songplay_id, start_time, f.user_id, level, song_id, artist_id, session_id,
       CASE WHEN c.user_id IS NULL THEN location END AS location,
       CASE WHEN c.user_id IS NULL THEN user_agent END AS user_agent
FROM facts f LEFT JOIN cancelled c ON f.user_id = c.user_id
"""
