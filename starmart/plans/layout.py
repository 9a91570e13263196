"""Stored layouts of the star schema: co-located buckets and time partitions.

``colocated_star_layout`` stores the fact and the artists dimension bucketed
alike on ``artist_id`` (fact sorted by ``start_time``, artists by
``artist_id`` within each bucket).  Per-artist counts and the join back to
artists then read matching buckets side by side: the plan has no exchange,
so no row moves between executors however large both tables grow.

``partitioned_star_export`` writes Parquet folders partitioned by the
calendar of ``start_time`` (or the release year), so time-range queries
read only the folders they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import star
from starmart.session import fresh_folder
from starmart.spec import ARTISTS, SONGPLAYS, SONGS, TIME, TableSpec, _c, I
from starmart.warehouse import Warehouse


def plays_per_artist_row(wh: Warehouse) -> DataFrame:
    """Each stored artists row with the number of stored songplays rows of its artist id.

    Both tables are bucketed on ``artist_id`` into the same number of
    buckets, so the aggregate and the join run bucket by bucket.  The merge
    hint keeps the planner from broadcasting instead.
    """
    counts = wh.table(SONGPLAYS).groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays"))
    artists = wh.table(ARTISTS)
    return (artists.hint("merge").join(counts, "artist_id", "left")
            .select("artist_id", "name", "location", "latitude", "longitude",
                    F.coalesce("plays", F.lit(0)).cast("long").alias("plays")))


def colocated_star_layout(spark: SparkSession, source_dir: str, buckets: int | None = None) -> DataFrame:
    """Store songplays and artists co-located on artist_id; plays per artists row."""
    events, songs = star.landed_inputs(spark, source_dir)
    wh = Warehouse(spark, fresh_folder(spark, "colocated"), buckets=buckets)
    wh.append(SONGPLAYS, star.songplay_candidates(events, songs))
    wh.append(ARTISTS, star.artist_candidates(songs))
    return plays_per_artist_row(wh)


# Export layouts: partition columns come last, in partition order.
SONGPLAYS_BY_MONTH = TableSpec(
    "songplays", SONGPLAYS.columns + (_c("year", I), _c("month", I)),
    identity="songplay_id", partition_by=("year", "month"))
TIME_BY_MONTH = TableSpec(
    "time", tuple(c for c in TIME.columns if c.name not in ("year", "month"))
    + (TIME.column("year"), TIME.column("month")),
    partition_by=("year", "month"))
SONGS_BY_YEAR = TableSpec(
    "songs", tuple(c for c in SONGS.columns if c.name != "year") + (SONGS.column("year"),),
    partition_by=("year",))
ARTISTS_FLAT = TableSpec("artists", ARTISTS.columns)

EXPORT_SPECS = (SONGPLAYS_BY_MONTH, SONGS_BY_YEAR, ARTISTS_FLAT, TIME_BY_MONTH)


def export_star(wh: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Replace each exported table as a whole (new version, then the pointer moves)."""
    t = F.col("start_time")
    fact = star.songplay_candidates(events, songs).select(
        *star.FACT_COLUMNS, F.year(t).alias("year"), F.month(t).alias("month"))
    wh.overwrite(SONGPLAYS_BY_MONTH, fact)
    wh.overwrite(SONGS_BY_YEAR, star.song_candidates(songs).select(
        *SONGS_BY_YEAR.data_columns))
    wh.overwrite(ARTISTS_FLAT, star.artist_candidates(songs))
    wh.overwrite(TIME_BY_MONTH, star.time_candidates(events).select(*TIME_BY_MONTH.data_columns))


def partition_counts(wh: Warehouse) -> DataFrame:
    """Rows per written partition of every exported table, read back from storage."""
    parts = []
    for spec in EXPORT_SPECS:
        df = wh.table(spec)
        if spec.partition_by:
            label = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string"))
                                       for c in spec.partition_by])
        else:
            label = F.lit("")
        parts.append(df.groupBy(label.alias("partition")).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(spec.name).alias("table_name"), "partition", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partitioned_star_export(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write songplays, songs, artists and time as partitioned Parquet; rows per partition."""
    events, songs = star.landed_inputs(spark, source_dir)
    wh = Warehouse(spark, root or fresh_folder(spark, "export"))
    wh.attach(EXPORT_SPECS)
    export_star(wh, events, songs)
    return partition_counts(wh)


COLOCATED_STAR_LAYOUT_SQL = f"""
WITH sp AS ({star.SONGPLAYS_SQL}), ar AS ({star.ARTISTS_SQL}),
c AS (SELECT artist_id, count(*) AS plays FROM sp GROUP BY artist_id)
SELECT ar.artist_id, ar.name, ar.location, ar.latitude, ar.longitude,
       coalesce(c.plays, 0) AS plays
FROM ar LEFT JOIN c USING (artist_id)
"""

PARTITIONED_STAR_EXPORT_SQL = f"""
WITH sp AS ({star.SONGPLAYS_SQL}), so AS ({star.SONGS_SQL}), ar AS ({star.ARTISTS_SQL}),
t AS ({star.TIME_SQL})
SELECT 'songplays' AS table_name,
       'year=' || year(start_time) || '/month=' || month(start_time) AS partition,
       count(*) AS row_count FROM sp GROUP BY 2
UNION ALL
SELECT 'songs', 'year=' || year, count(*) FROM so GROUP BY 2
UNION ALL
SELECT 'artists', '', count(*) FROM ar
UNION ALL
SELECT 'time', 'year=' || year || '/month=' || month, count(*) FROM t GROUP BY 2
"""
