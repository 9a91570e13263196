"""What conversations share: a trie of their turns, with totals for every subtree.

Conversations that begin with the same turns share a path from the root.  A prefix is known by a
running sum of hashes of its turns and their places, so it is found without gathering a
conversation anywhere, however long it is.

Totals of subtrees come from centroid decomposition.  In every component of the tree, the nodes with more than half
of the component's weight below them are a path from the top to the centroid.  What lies at or
below the centroid is added to every node of that path; then the centroid goes, and the parts it
held together are components of their own.  So the number of steps grows with the logarithm of
the component's size, not with its depth.  Large components are split by joins; parts small enough
for a task are finished there, by the same steps on arrays.

Turns are in the order of ``turn``, NULL first, ties by what they say.  A NULL role or text is empty.  Repeated
rows are turns of their own.  Rows without a conversation id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import word_count
from starmart.operators.identity import with_dense_identity
from starmart.operators.sequence import with_running_sum
from starmart.session import checkpoint_root

#: Nodes that one task holds at a time, about.
PART_NODES = 100_000
#: Turns of a conversation that are summed in one window.
_RUN = 1_000
#: Ids are joined in spans of this many before they are hashed.
_SPAN = 1_000
TOTALS = ("n_leaves", "saved_tokens")


def numbered_turns(turns: DataFrame, order: tuple[str, ...] = ("role", "text")) -> DataFrame:
    """Adds ``place``, a turn's position in its conversation from 1.

    All turns are sorted over all tasks, so a long conversation may lie in several.
    """
    checkpoint_root(turns.sparkSession)
    keys = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.xxhash64(*order)]
    known = turns.where("conv_id is not null")
    line, _ = with_dense_identity(known.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(), "place")
    first = line.groupBy("conv_id").agg(F.min("place").alias("first"))
    return line.join(first, "conv_id").withColumn("place", F.col("place") - F.col("first") + 1).drop("first")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: ``conv_id``, ``depth``, the prefix it ends as ``node``, the one before it as ``up``, and its words."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    small = turns.select(F.col("conv_id").cast("long"), F.col("turn"), word_count("text").alias("words"),
                         *[F.xxhash64(F.lit(k), *said).alias(f"said{k}") for k in (0, 1)])
    placed = numbered_turns(small, ("said0", "said1")).withColumnRenamed("place", "depth")
    high, low = (F.shiftright(F.xxhash64(F.lit(k), "depth", "said0", "said1"), 14) for k in (2, 3))
    mark = (high.cast("decimal(16,0)") * F.lit(1 << 50).cast("decimal(16,0)") + low.cast("decimal(16,0)")).cast("decimal(38,0)")
    summed = with_running_sum(placed.select("conv_id", "depth", "words", mark.alias("mark")), ["conv_id"], ["depth"],
                              "mark", "depth", "node", _RUN)
    return summed.select("conv_id", "depth", "words", F.col("node").cast("decimal(38,0)").alias("node"),
                         (F.col("node") - F.col("mark")).cast("decimal(38,0)").alias("up"))


def _tops(up: np.ndarray) -> np.ndarray:
    """The topmost node above each node; -1 stands above a top."""
    at = np.where(up < 0, np.arange(len(up)), up)
    while (at != at[at]).any():
        at = at[at]
    return at


def subtree_sums(up: np.ndarray, depth: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the subtree of every node of a forest.

    ``weight`` is a positive number per node, already summed over its subtree; it decides where to split.
    """
    up, weight, sums, open_ = up.copy(), weight.copy(), np.zeros_like(values), np.ones(len(up), bool)
    while open_.any():
        top = _tops(up)
        path = open_ & (2 * weight > weight[top])
        deepest = np.full(len(up), -1)
        np.maximum.at(deepest, top[path], depth[path])
        centroid = path & (depth == deepest[top])
        of = np.full(len(up), -1)
        of[top[centroid]] = np.flatnonzero(centroid)
        below = _tops(np.where(centroid, -1, up))
        totals = np.zeros_like(values)
        np.add.at(totals, below, values)
        sums[path] += totals[of[top[path]]]
        above = path & ~centroid
        weight[above] -= weight[of[top[above]]]
        open_ &= ~centroid
        up[centroid | ((up >= 0) & centroid[up])] = -1
    return sums


def _split(tree: DataFrame, paths: DataFrame, most: int) -> DataFrame:
    """Takes centroids out of the components with over ``most`` nodes until none is left.

    A node lies below another if the conversation it is named after passes through both.
    Centroids that were taken out have no ``top``.
    """
    while True:
        large = tree.where("top is not null").groupBy("top").agg(
            F.count("*").alias("nodes"), F.max("weight").alias("whole")).where(F.col("nodes") > most).drop("nodes").checkpoint()
        if large.isEmpty():
            return tree
        placed = tree.join(large, "top", "left").withColumn("path", F.coalesce(2 * F.col("weight") > F.col("whole"), F.lit(False)))
        centres = placed.where("path").groupBy("top").agg(F.max_by(F.struct("node", "depth", "weight"), "depth").alias("c")).select(
            "top", F.col("c.node").alias("c_node"), F.col("c.depth").alias("c_depth"), F.col("c.weight").alias("c_weight"))
        below = paths.join(centres, F.col("up") == F.col("c_node")).select("conv_id", "top", F.col("node").alias("child"))
        known = placed.join(centres, "top", "left").join(below, ["conv_id", "top"], "left")
        known = known.withColumns({"is_centre": F.coalesce(F.col("node") == F.col("c_node"), F.lit(False)),
                                   "under": F.coalesce(F.col("child").isNotNull() & (F.col("depth") > F.col("c_depth")), F.lit(False))}).checkpoint()
        totals = known.where("is_centre or under").groupBy("top").agg(*[F.sum(c).alias(f"more_{c}") for c in TOTALS])
        tree = known.join(totals, "top", "left").select(
            "node", "up", "conv_id", "depth", *TOTALS,
            *[(F.col(f"all_{c}") + F.when(F.col("path"), F.col(f"more_{c}")).otherwise(0)).alias(f"all_{c}") for c in TOTALS],
            F.when(F.col("path") & ~F.col("is_centre"), F.col("weight") - F.col("c_weight")).otherwise(F.col("weight")).alias("weight"),
            F.when(F.col("is_centre"), None).when(F.col("under"), F.col("child")).otherwise(F.col("top")).alias("top")).checkpoint()


def _rolled_up(nodes: DataFrame, paths: DataFrame, most: int) -> DataFrame:
    """``node`` and the ``TOTALS`` of its subtree."""
    tree = _split(nodes.select("node", "up", "conv_id", "depth", "weight", *TOTALS, F.lit(0).cast("decimal(38,0)").alias("top"),
                               *[F.lit(0).cast("long").alias(f"all_{c}") for c in TOTALS]), paths, most)
    open_ = tree.where("top is not null")

    def finish(part: pa.Table) -> pa.Table:
        up = pc.fill_null(pc.index_in(part["up"], part["node"].combine_chunks()), -1).to_numpy()
        values = np.stack([part[c].to_numpy() for c in TOTALS], axis=1)
        sums = subtree_sums(up.astype(np.int64), part["depth"].to_numpy(), part["weight"].to_numpy(), values)
        return pa.table({"node": part["node"], **{c: pc.add(part[f"all_{c}"], pa.array(sums[:, i])) for i, c in enumerate(TOTALS)}})

    parts = max(1, -(-nodes.count() // most))
    kinds = "node decimal(38,0), " + ", ".join(f"{c} bigint" for c in TOTALS)
    small = open_.groupBy(F.pmod(F.xxhash64("top"), F.lit(parts))).applyInArrow(finish, kinds)
    return small.unionByName(tree.where("top is null").select("node", *[F.col(f"all_{c}").alias(c) for c in TOTALS]))


def _id_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of the ids that end there, in order.

    A digest is made in one go from front to back, so the ids are first joined to long pieces.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / _SPAN).alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == last:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = node, sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"node": last, "ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema({"node": pa.decimal128(38, 0), "ends_sha256": pa.string()})
    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(
        run, "node decimal(38,0), ends_sha256 string")


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None, most: int = PART_NODES) -> DataFrame:
    """One row per different beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may add ids of
    conversations without turns.  A row has its smallest conversation, ``depth`` (turns), its parent's
    smallest conversation, the numbers of conversations, of children and of leaves below, the
    words saved if each turn in the subtree is stored once, and a digest of the conversations that end there.
    """
    checkpoint_root(turns.sparkSession)
    steps = _prefixes(turns).checkpoint()
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("length"))
    if conversations is not None:
        others = conversations.select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("length")).where("conv_id is not null")
        lengths = lengths.unionByName(others).groupBy("conv_id").agg(F.max("length").alias("length"))
    lengths = lengths.checkpoint()
    root = F.lit(0).cast("decimal(38,0)")
    rows = steps.join(lengths, "conv_id").unionByName(lengths.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), root.alias("node"),
        F.lit(None).cast("decimal(38,0)").alias("up"), "length"))
    found = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("up").alias("up"), F.count("*").alias("n_convs"),
        F.min("words").alias("words"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight")).checkpoint()
    children = found.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = found.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}).checkpoint()
    parents = found.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop(*TOTALS).join(parents, "up", "left").join(_rolled_up(nodes, steps, most), "node")
            .join(_id_digests(rows.where("depth = length")), "node", "left").select(
                "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS,
                F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
