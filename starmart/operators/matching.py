"""Matching song plays to catalogue records.

A play matches a catalogue record when the log's artist and song equal the
record's artist name and title exactly: case, blanks and Unicode form count
and NULL never matches.  The join is many-to-many: several song ids can share
an artist and title.

The catalogue side is cut to the columns it contributes, repeated records
included, and Spark decides the physical strategy: a broadcast when the planner's size estimate (or AQE's
measured shuffle size) is under the broadcast threshold, otherwise a
sort-merge join whose hot keys (one song can carry a tenth of all plays) AQE
splits across several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def song_plays(events: DataFrame) -> DataFrame:
    """Rows whose page is exactly ``NextSong``; a NULL page is not a play."""
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def _key(c: Column, ignore_trailing_blanks: bool) -> Column:
    return F.rtrim(c) if ignore_trailing_blanks else c


def match_songs(plays: DataFrame, catalogue: DataFrame,
                catalogue_cols=("song_id", "artist_id"),
                ignore_trailing_blanks: bool = False,
                artist_col: str = "artist", song_col: str = "song") -> DataFrame:
    """Inner join of plays to catalogue records on artist and title.

    ``catalogue`` needs ``artist_name``, ``title`` and ``catalogue_cols``; the
    result has the play's columns plus ``catalogue_cols``.  With
    ``ignore_trailing_blanks`` the keys are compared after removing trailing
    spaces (still case-sensitive).
    """
    cat = catalogue.select(
        _key(F.col("artist_name"), ignore_trailing_blanks).alias("_m_artist"),
        _key(F.col("title"), ignore_trailing_blanks).alias("_m_title"),
        *catalogue_cols,
    )
    p = plays.withColumn("_m_artist", _key(F.col(artist_col), ignore_trailing_blanks)) \
             .withColumn("_m_title", _key(F.col(song_col), ignore_trailing_blanks))
    return p.join(cat, ["_m_artist", "_m_title"], "inner").drop("_m_artist", "_m_title")
