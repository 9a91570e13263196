"""Mixing sources to target weights, in blocks of equal token count.

Every source has a weight.  The mix is as large as the corpus; each source gets
its share by weight, but at most ``MAX_EPOCHS`` times its own size, and what it
can't give is shared among the others by weight.

Sources are cut into shards of bounded size.  Blocks of ``BLOCK_TOKENS`` tokens go
to the shards by highest quotients (Sainte-Lague: the target divided by 1, 3,
5, ...), which gives every shard a whole number of blocks.  Each shard lays its
documents end to end in a seeded order, again and again, and takes its blocks
from the front.  So a document is taken whole for every full pass, and only one
per shard is cut.

A NULL source is a source of its own, ordered last.  Documents without words have
size 0 and are never taken.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.rows import numbered_matches, word_count
from starmart.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BLOCK_TOKENS = 16
SHARD_TOKENS = 20_000
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` and its number of ``shards``.

    Sources in code point order take the weights in turn.  Targets are
    ``min(max_epochs * size, level * weight)`` for the level that makes them add up to
    the corpus.  The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
               .withColumn("most", F.lit(float(max_epochs)) * F.col("source_size")))
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = sources.withColumn("level", level)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("most") * (1 + 1e-12), F.col("level"))
    return levels.withColumn("level", F.max(reached).over(everything)).select(
        "source", "source_size",
        F.least("most", F.col("level") * F.col("weight")).alias("target"),
        F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_TOKENS)).alias("shards"))


def shard_quotas(shards: DataFrame, block: int = BLOCK_TOKENS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``blocks`` to rows of (source, shard, shard_size, share): seats by highest quotients.

    ``share`` is the shard's part of the target.  Rounding ``share / block`` gives each
    shard its seats for the divisor ``block``; the few seats that are then missing
    from the house, or too many, follow the quotients next in line.
    """
    rounded = shards.withColumn("seats", F.floor(F.col("share") / block + 0.5)).checkpoint()
    total = rounded.agg(F.sum("share"), F.sum("seats"), F.count("*")).first()
    missing = round((total[0] or 0.0) / block) - (total[1] or 0)
    if not missing:
        return rounded.withColumnRenamed("seats", "blocks")
    # no shard can gain or lose more seats than this
    reach = F.ceil(F.col("share") * ((abs(missing) + total[2]) / total[0])) + 1
    if missing > 0:
        last = F.least(F.col("seats") + reach, F.ceil(F.col("shard_size") * max_epochs / block)) - 1
        line = rounded.where(last >= F.col("seats")).withColumn("k", F.explode(F.sequence("seats", last)))
    else:
        line = rounded.where("seats > 0").withColumn("k", F.explode(F.sequence(
            F.greatest(F.lit(0), F.col("seats") - reach), F.col("seats") - 1)))
    quotient = F.col("share") / (2 * F.col("k") + 1)
    step = 1 if missing > 0 else -1
    changed = (line.orderBy(quotient.desc() if missing > 0 else quotient.asc(), "source", "shard", "k")
               .limit(abs(missing)).groupBy("source", "shard").agg((F.count("*") * step).alias("change")))
    same = (F.col("r.source").eqNullSafe(F.col("c.source"))) & (F.col("r.shard") == F.col("c.shard"))
    return rounded.alias("r").join(changed.alias("c"), same, "left").select(
        "r.source", "r.shard", "r.shard_size", "r.share",
        (F.col("r.seats") + F.coalesce("c.change", F.lit(0))).alias("blocks"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """Per row: id, ``content``, ``size``, ``source_size``, ``target`` and ``taken``, the words it gives."""
    checkpoint_root(docs.sparkSession)
    content = F.xxhash64(text_col)
    sizes = docs.select(
        F.col(id_col).alias("id"), content.alias("content"), F.col(source_col).alias("source"),
        word_count(text_col).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), content).alias("draw")).checkpoint()
    targets = source_targets(sizes, weights)
    placed = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.*", "t.source_size", "t.target", F.pmod("d.draw", "t.shards").alias("shard"))
    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"),
        F.first("target").alias("target")).select(
        "source", "shard", "shard_size",
        F.coalesce(F.try_divide(F.col("target") * F.col("shard_size"), F.col("source_size")), F.lit(0.0))
        .alias("share"))
    quotas = shard_quotas(shards).select(
        F.col("source").alias("q_source"), F.col("shard").alias("q_shard"), "shard_size",
        F.least(F.col("blocks") * BLOCK_TOKENS, F.col("shard_size") * MAX_EPOCHS).alias("quota"))
    queue = Window.partitionBy("source", "shard").orderBy("draw", "id", "content").rowsBetween(
        Window.unboundedPreceding, 0)
    passes = F.coalesce(F.floor(F.try_divide("quota", "shard_size")), F.lit(0))
    rest = F.col("quota") - passes * F.col("shard_size")
    cut = F.greatest(F.lit(0), F.least(F.col("end"), rest) - (F.col("end") - F.col("size")))
    return (placed.join(quotas, F.col("source").eqNullSafe(F.col("q_source")) & (F.col("shard") == F.col("q_shard")))
            .withColumn("end", F.sum("size").over(queue))
            .select(F.col("id").alias(id_col), "content", "size", "source_size", "target",
                    (passes * F.col("size") + cut).cast("long").alias("taken")))


def mix_report(docs: DataFrame) -> DataFrame:
    return mix(docs).drop("content")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix as documents: each row as often as it is taken.

    A part that is taken becomes a whole copy by a seeded draw, with the part's size as its chance.
    So documents of every length keep their expected share, also those longer than a shard's quota.
    """
    chance = F.pmod(F.xxhash64(F.lit("copies"), F.lit(SEED), F.col(id_col), "content"), F.lit(1 << 30)) / (1 << 30)
    taken = mix(docs, id_col, text_col).where("size > 0").withColumn(
        "copies", F.floor(F.col("taken") / F.col("size") + chance))
    plan = (taken.groupBy(F.col(id_col).alias("key_id"), F.col("content").alias("key_content"))
            .agg(F.sum("copies").cast("long").alias("copies"), F.count("*").alias("n")).where("copies > 0"))
    own = F.floor((F.col("copies") + F.col("n") - F.col("nth")) / F.col("n")).cast("int")
    return (numbered_matches(docs, plan, id_col, text_col).withColumn("times", own).where("times > 0")
            .withColumn("again", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*"))
