"""What happens while songs play: how many at once, how they are received, and what an upgrade changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import parse_user_id
from starmart.functions.time import epoch_ms_to_timestamp, utc_date_of
from starmart.operators.matching import PLAY_PAGE
from starmart.operators.repeats import distinct_rows
from starmart.operators.sequence import with_last_before, with_next_time, with_running_sum
from starmart.plans.listening import distinct_plays, log, plays_of

_HOUR, _DAY = 3_600, 86_400
FEEDBACK = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}
WINDOW_DAYS = 14


def concurrent_plays(plays: DataFrame) -> DataFrame:
    """Per UTC day the most ``plays`` (``ts``, ``length``) in progress in one second, and the first such second.

    Starts count up and ends count down; sums run within an hour and are carried from hour to hour.
    """
    start = F.floor(F.col("ts") / 1000)
    spans = plays.select(start.alias("start"), (start + F.ceil("length")).alias("end"))
    marks = spans.select("start", "end", F.explode(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("second"), F.lit(-1).alias("step")))).alias("m")).select("m.*")
    # a day that begins in the middle of a play has its first second counted too
    days = spans.agg(F.floor(F.min("start") / _DAY).alias("a"), F.floor(F.max("end") / _DAY).alias("b")).where("a IS NOT NULL")
    midnights = days.select(F.explode(F.sequence("a", "b")).alias("d")).select((F.col("d") * _DAY).alias("second"), F.lit(0).alias("step"))
    steps = marks.unionByName(midnights).groupBy("second").agg(F.sum("step").alias("step"))
    playing = with_running_sum(steps, [], ["second"], "step", "second", "playing", _HOUR)
    best = playing.groupBy(F.floor(F.col("second") / _DAY).alias("d")).agg(
        F.max(F.struct("playing", (-F.col("second")).alias("second"))).alias("top")).where("top.playing > 0")
    peak_at = epoch_ms_to_timestamp(-F.col("top.second") * 1000)
    return best.select(F.to_date(peak_at).alias("day"), F.col("top.playing").cast("long").alias("peak_plays"), peak_at.alias("peak_at"))


def peak_concurrent_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's highest number of songs playing at the same moment."""
    return concurrent_plays(distinct_plays(log(spark, source_dir), "ts", "length").where("length > 0"))


PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (
  SELECT ts // 1000 AS a, ts // 1000 + CAST(ceil(length) AS BIGINT) AS b
  FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND length > 0)),
busy AS (SELECT unnest(range(a, b)) AS s FROM p),
n AS (SELECT s, count(*) AS n FROM busy GROUP BY s)
SELECT CAST(make_timestamp(s * 1000000) AS DATE) AS day, max(n) AS peak_plays,
       make_timestamp(arg_max(s, struct_pack(n := n, s := -s)) * 1000000) AS peak_at
FROM n GROUP BY 1
"""


def reception(events: DataFrame) -> DataFrame:
    """Per (artist, song) its plays and how listeners took them.

    Feedback belongs to the last play before it in the session; a play is skipped when the next one starts before it ends.
    """
    keys = ["sessionId", "userId"]
    is_play = F.col("page") == F.lit(PLAY_PAGE)
    heard = events.where((F.col("userId") != "") & F.col("page").isin(PLAY_PAGE, *FEEDBACK.values()))
    rows = distinct_rows(heard, [*keys, "ts", "itemInSession", "page", "length", "artist", "song"]).select(
        *keys, "ts", "itemInSession", "page", "length", F.when(is_play, F.struct("artist", "song")).alias("played"))
    # of plays that tie, the smallest comes last and so gets the feedback; feedback at the same place precedes them
    order = [F.asc("ts"), F.asc("itemInSession"), F.col("played").isNotNull(), F.desc_nulls_first("played.artist"),
             F.desc_nulls_first("played.song")]
    known = with_last_before(rows, keys, order, "played", "ts", "heard")
    known = with_next_time(known, keys, is_play, "ts", "next_play")
    return known.select(F.coalesce("played", "heard").alias("of"), "page", "ts", "length", "next_play").where("of IS NOT NULL").groupBy(
        F.col("of.artist").alias("artist"), F.col("of.song").alias("song")).agg(
        F.count_if(is_play).alias("plays"),
        F.count_if(is_play & (F.col("next_play") < F.col("ts") + F.col("length") * 1000)).alias("skipped"),
        *[F.count_if(F.col("page") == page).alias(name) for name, page in FEEDBACK.items()])


def song_reception(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each song is skipped, liked, disliked or put on a playlist while it plays."""
    return reception(log(spark, source_dir))


SONG_RECEPTION_SQL = """
WITH e AS (SELECT row_number() OVER () AS id, * FROM (
  SELECT DISTINCT * FROM listen_events
  WHERE userId <> '' AND page IN ('NextSong', 'Thumbs Up', 'Thumbs Down', 'Add to Playlist'))),
p AS (SELECT * FROM e WHERE page = 'NextSong'),
own AS (
  SELECT artist, song, count(*) AS plays, count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM p q WHERE q.sessionId = p.sessionId AND q.userId = p.userId AND q.ts > p.ts
      AND q.ts < p.ts + p.length * 1000)) AS skipped
  FROM p GROUP BY artist, song),
heard AS (
  SELECT f.page, p.artist, p.song FROM e f JOIN p
    ON p.sessionId = f.sessionId AND p.userId = f.userId AND (p.ts, p.itemInSession) < (f.ts, f.itemInSession)
  WHERE f.page <> 'NextSong'
  QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY p.ts DESC, p.itemInSession DESC, p.artist NULLS LAST, p.song NULLS LAST) = 1)
SELECT o.artist, o.song, o.plays, o.skipped,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up, count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
FROM own o LEFT JOIN heard h ON o.artist IS NOT DISTINCT FROM h.artist AND o.song IS NOT DISTINCT FROM h.song
GROUP BY ALL
"""


def upgrade_listening_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays per active day in the 14 days before and after each user's move from free to paid."""
    # One user can hold a large share of the log.  Repeats go before rows meet by user, and the side with
    # one row per user is the one kept in memory, so no task sorts or collects a user's rows.
    events = log(spark, source_dir).where("userId <> ''")
    free = events.where("level = 'free'").groupBy(F.col("userId").alias("who")).agg(F.min("ts").alias("free_at"))
    paid = events.where("level = 'paid'").select("userId", "ts")
    moved = (paid.join(free.hint("shuffle_hash"), (F.col("userId") == F.col("who")) & (F.col("ts") >= F.col("free_at")))
             .groupBy("who").agg(F.min("ts").alias("at")))
    near = distinct_rows(events, ["userId", "ts", "page"]).join(moved.hint("shuffle_hash"), F.col("userId") == F.col("who")).where(
        (F.col("ts") - F.col("at")).between(-WINDOW_DAYS * _DAY * 1000, WINDOW_DAYS * _DAY * 1000 - 1)).drop("who")
    days = near.groupBy("userId", "at", (F.col("ts") >= F.col("at")).alias("after"), utc_date_of("ts").alias("day")).agg(
        F.count_if(F.col("page") == F.lit(PLAY_PAGE)).alias("plays"))
    sides = []
    for name, side in (("before", ~F.col("after")), ("after", F.col("after"))):
        plays, active = F.coalesce(F.sum(F.when(side, F.col("plays"))), F.lit(0)), F.count_if(side)
        sides += [plays.alias(f"plays_{name}"), active.alias(f"active_days_{name}"), F.try_divide(plays, active).alias(f"plays_per_day_{name}")]
    return days.groupBy("userId", "at").agg(*sides).select(
        parse_user_id("userId").alias("user_id"), epoch_ms_to_timestamp("at").alias("upgraded_at"),
        *[f"{c}_{name}" for name in ("before", "after") for c in ("plays", "active_days", "plays_per_day")])


UPGRADE_LISTENING_CHANGE_SQL = """
WITH e AS (SELECT DISTINCT * FROM listen_events WHERE userId <> ''),
f AS (SELECT userId, min(ts) AS free_at FROM e WHERE level = 'free' GROUP BY userId),
u AS (SELECT e.userId, min(ts) AS moved FROM e JOIN f ON e.userId = f.userId AND ts >= free_at WHERE level = 'paid' GROUP BY e.userId),
w AS (SELECT u.userId, u.moved, ts >= u.moved AS late, page, CAST(make_timestamp(ts * 1000) AS DATE) AS day
      FROM e JOIN u ON e.userId = u.userId AND ts >= u.moved - 1209600000 AND ts < u.moved + 1209600000),
n AS (SELECT userId, moved, count(*) FILTER (WHERE NOT late AND page = 'NextSong') AS pb, count(DISTINCT day) FILTER (WHERE NOT late) AS db,
             count(*) FILTER (WHERE late AND page = 'NextSong') AS pa, count(DISTINCT day) FILTER (WHERE late) AS da
      FROM w GROUP BY userId, moved)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, make_timestamp(moved * 1000) AS upgraded_at,
       pb AS plays_before, db AS active_days_before, pb / nullif(db, 0) AS plays_per_day_before,
       pa AS plays_after, da AS active_days_after, pa / nullif(da, 0) AS plays_per_day_after
FROM n
"""


def shared_listening(plays: DataFrame) -> DataFrame:
    """Users on whose account several sessions play in the same second, from plays with ``ts`` and ``length``.

    A session plays from the first to the last second of plays that touch or overlap.  Sums of starts and ends, carried
    from hour to hour, count the sessions at any time; no two plays are compared with each other.
    """
    user, session = ["userId"], ["userId", "sessionId"]
    start = F.floor(F.col("ts") / 1000)
    spans = plays.select(*session, start.alias("start"), (start + F.ceil("length")).alias("end")).distinct()
    marks = spans.select(*session, F.explode(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("second"), F.lit(-1).alias("step")))).alias("m")).groupBy(
        *session, F.col("m.second").alias("second")).agg(F.sum("m.step").alias("step"))
    songs = with_running_sum(marks, session, ["second"], "step", "second", "songs", _HOUR)
    before = F.col("songs") - F.col("step")
    edges = songs.select(*session, "second", ((F.col("songs") > 0).cast("int") - (before > 0).cast("int")).alias("step")).where("step <> 0")

    steps = edges.groupBy(*user, "second").agg(F.sum("step").alias("step"))
    playing = with_running_sum(steps, user, ["second"], "step", "second", "playing", _HOUR)
    timed = with_next_time(playing, user, F.lit(True), "second", "until", _HOUR).withColumn(
        "shared", F.when(F.col("playing") > 1, F.col("until") - F.col("second")).otherwise(0))
    # a session takes part if shared seconds passed between one of its starts and the end after it
    passed = with_running_sum(timed, user, ["second"], "shared", "second", "passed", _HOUR).select(
        *user, "second", "playing", "shared", (F.col("passed") - F.col("shared")).alias("passed"))
    part = edges.join(passed, [*user, "second"]).groupBy(*session).agg((-F.sum(F.col("step") * F.col("passed"))).alias("own")).where("own > 0")
    totals = passed.groupBy(*user).agg(F.sum("shared").alias("overlap_seconds"), F.max("playing").alias("max_sessions"))
    return totals.where("overlap_seconds > 0").join(part.groupBy(*user).agg(F.count("*").alias("sessions")), user).select(
        parse_user_id("userId").alias("user_id"), "overlap_seconds", "sessions", "max_sessions")


def overlapping_listening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts on which several sessions play at the same moment, as shared or automated ones do."""
    return shared_listening(plays_of(log(spark, source_dir)).where("userId <> '' AND length > 0"))


OVERLAPPING_LISTENING_SQL = """
WITH busy AS (
  SELECT DISTINCT userId, sessionId, unnest(range(ts // 1000, ts // 1000 + CAST(ceil(length) AS BIGINT))) AS s
  FROM listen_events WHERE page = 'NextSong' AND userId <> '' AND length > 0),
n AS (SELECT *, count(*) OVER (PARTITION BY userId, s) AS n FROM busy)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, count(DISTINCT s) AS overlap_seconds, count(DISTINCT sessionId) AS sessions, max(n) AS max_sessions
FROM n WHERE n > 1 GROUP BY userId
"""
