"""Table specifications for the staging tables and the star schema.

A :class:`TableSpec` carries what Spark's Parquet tables cannot declare on
their own: text length limits, required (NOT NULL) columns, a primary key
that is reported but not enforced, an identity column, and the
distribution and sort keys that decide the stored layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    limit: int | None = None  # longest allowed text, None for unlimited


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    identity: str | None = None
    dist_key: str | None = None
    sort_key: str | None = None
    partition_by: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def data_columns(self) -> list[str]:
        """Columns an insert fills, in table order (all but the identity)."""
        return [c.name for c in self.columns if c.name != self.identity]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.limit for c in self.columns if c.limit is not None}

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _c(name, dtype, required=False, limit=None):
    return Column(name, dtype, required, limit)


STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        _c("staging_event_id", L),
        _c("artist", S, limit=200),
        _c("auth", S, limit=10),
        _c("first_name", S, limit=100),
        _c("gender", S, limit=1),
        _c("itemInSession", I),
        _c("last_name", S, limit=100),
        _c("length", D),
        _c("level", S, limit=4),
        _c("location", S, limit=200),
        _c("method", S, limit=5),
        _c("page", S, limit=20),
        _c("registration", D),
        _c("session_id", I),
        _c("song", S, limit=200),
        _c("status", I),
        _c("ts", L),
        _c("user_agent", S),
        _c("user_id", I),
    ),
    primary_key=("staging_event_id",),
    identity="staging_event_id",
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        _c("staging_song_id", L),
        _c("num_songs", I),
        _c("artist_id", S, limit=30),
        _c("artist_latitude", D),
        _c("artist_longitude", D),
        _c("artist_location", S, limit=200),
        _c("artist_name", S, limit=200),
        _c("song_id", S, limit=30),
        _c("title", S, limit=200),
        _c("duration", D),
        _c("year", I),
    ),
    primary_key=("staging_song_id",),
    identity="staging_song_id",
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        _c("songplay_id", L),
        _c("start_time", TS, required=True),
        _c("user_id", I),
        _c("level", S, limit=4),
        _c("song_id", S, required=True, limit=20),
        _c("artist_id", S, required=True, limit=20),
        _c("session_id", I, required=True),
        _c("location", S, limit=200),
        _c("user_agent", S),
    ),
    identity="songplay_id",
    dist_key="artist_id",
    sort_key="start_time",
)

USERS = TableSpec(
    "users",
    (
        _c("user_id", I, required=True),
        _c("first_name", S, limit=100),
        _c("last_name", S, limit=100),
        _c("gender", S, limit=1),
        _c("level", S, limit=4),
    ),
    primary_key=("user_id",),
)

SONGS = TableSpec(
    "songs",
    (
        _c("song_id", S, required=True, limit=20),
        _c("title", S, limit=200),
        _c("artist_id", S, required=True, limit=20),
        _c("year", I),
        _c("duration", D),
    ),
    primary_key=("song_id",),
    sort_key="year",
)

ARTISTS = TableSpec(
    "artists",
    (
        _c("artist_id", S, required=True, limit=20),
        _c("name", S, limit=200),
        _c("location", S, limit=200),
        _c("latitude", D),
        _c("longitude", D),
    ),
    dist_key="artist_id",
    sort_key="artist_id",
)

TIME = TableSpec(
    "time",
    (
        _c("start_time", TS, required=True),
        _c("hour", I),
        _c("day", I),
        _c("week", I),
        _c("month", S, limit=8),
        _c("year", I),
        _c("weekday", S, limit=10),
    ),
    sort_key="start_time",
)

# Current profile per user, kept by merging newer log rows (one row per user_id).
USERS_LATEST = TableSpec(
    "users_latest",
    (
        _c("user_id", I),
        _c("first_name", S),
        _c("last_name", S),
        _c("gender", S),
        _c("level", S),
        _c("location", S),
        _c("last_ts", L, required=True),
        _c("session_id", I),
        _c("item_in_session", I),
    ),
    primary_key=("user_id",),
)

# Free/paid validity intervals per user, keyed on (user_id, valid_from).
USER_LEVEL_HISTORY = TableSpec(
    "user_level_history",
    (
        _c("user_id", I),
        _c("level", S),
        _c("valid_from", TS, required=True),
        _c("valid_to", TS),
    ),
    primary_key=("user_id", "valid_from"),
    sort_key="valid_from",
)

STAGING_SPECS = (STAGING_EVENTS, STAGING_SONGS)
STAR_SPECS = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_SPECS = STAGING_SPECS + STAR_SPECS
SPECS_BY_NAME = {s.name: s for s in ALL_SPECS}
