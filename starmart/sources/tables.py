"""Reading the landed input tables.

``listen_events`` holds log records as landed (JSON key names, ``userId`` as
text); ``song_records`` holds catalogue records.  The two ``*_view``
functions give them the staging tables' column names and types, so the star
transforms run unchanged on either landed records or loaded staging tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import parse_user_id


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed table, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def staged_events_view(listen_events: DataFrame) -> DataFrame:
    """Landed log records shaped like ``staging_events`` (without its identity)."""
    return listen_events.select(
        "artist", "auth",
        F.col("firstName").alias("first_name"),
        "gender", "itemInSession",
        F.col("lastName").alias("last_name"),
        "length", "level", "location", "method", "page", "registration",
        F.col("sessionId").alias("session_id"),
        "song", "status", "ts",
        F.col("userAgent").alias("user_agent"),
        parse_user_id("userId").alias("user_id"),
    )


def staged_songs_view(song_records: DataFrame) -> DataFrame:
    """Landed catalogue records shaped like ``staging_songs`` (without its identity)."""
    return song_records.select(
        "num_songs", "artist_id", "artist_latitude", "artist_longitude",
        "artist_location", "artist_name", "song_id", "title", "duration", "year",
    )
