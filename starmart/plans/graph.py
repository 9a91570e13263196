"""Artist rank: PageRank over the artist-to-next-artist transition graph.

Edges come from neighbouring plays within a session (found with the
bucketed sequence operator, so a long session does not sit in one task);
weights are transition counts.  The power iteration is a join of the rank
table with the edge table and a grouped sum per target, all on Spark.  The
only values that reach the driver are two scalars per iteration: the rank
mass held by artists without outgoing edges (spread evenly, as PageRank
prescribes) and the L1 change used to stop.  Lineage is cut with
``checkpoint()`` into the session's checkpoint folder after every iteration
(the rank table has one row per artist), so a lost executor recomputes at
most one iteration.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import checkpoint_root
from starmart.plans.listening import log, plays_of
from starmart.plans.sessions import play_neighbours

DAMPING = 0.85


def transition_edges(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): artists with a play, and weighted edges between different artists."""
    n = play_neighbours(spark, source_dir, artist_required=True)
    nodes = (plays_of(log(spark, source_dir)).where(F.col("artist").isNotNull())
             .select(F.col("artist").alias("node")).distinct())
    edges = (n.where(F.col("has_prev") & (F.col("prev_artist") != F.col("artist")))
             .groupBy(F.col("prev_artist").alias("src"), F.col("artist").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("w")))
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             tol: float = 1e-10, max_iter: int = 300) -> DataFrame:
    """PageRank scores (summing to 1) of ``nodes`` (column ``node``) over ``edges`` (src, dst, w)."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    probs = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    base = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("_dangling")),
                      "node", "left").select("node", F.coalesce("_dangling", F.lit(True)).alias("dangling"))
    rank = base.withColumn("score", F.lit(1.0 / n)).checkpoint()
    dangling = rank.agg(F.sum(F.when(F.col("dangling"), F.col("score")))).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = (probs.join(rank.select(F.col("node").alias("src"), "score"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("score")).alias("_in")))
        new = (rank.select("node", "dangling", F.col("score").alias("_old"))
               .join(contrib, "node", "left")
               .select("node", "dangling", "_old",
                       (F.lit((1.0 - damping) / n)
                        + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n)))
                       .alias("score")))
        # Each step reads the previous ranks twice, so the plan would double every
        # iteration; the rank table (one row per artist) is checkpointed instead.
        new = new.checkpoint()
        stats = new.agg(F.sum(F.abs(F.col("score") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("score"))).alias("dangling")).first()
        rank = new.drop("_old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['delta']} after {max_iter} steps")
    probs.unpersist()
    edges.unpersist()
    return rank.select(F.col("node"), "score")


def artist_transition_rank(spark: SparkSession, source_dir: str, damping: float = DAMPING) -> DataFrame:
    """PageRank score of every artist with a play, over within-session artist transitions."""
    nodes, edges = transition_edges(spark, source_dir)
    return pagerank(nodes, edges, damping).select(F.col("node").alias("artist"), "score")
