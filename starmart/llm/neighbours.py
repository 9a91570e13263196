"""Approximate nearest neighbours by largest inner product.

A tree of k-means clusters is fitted on a bounded sample; every vector then belongs
to one leaf, and leaves that lie side by side in the tree make up blocks of about ``BLOCK`` vectors.
A query walks the tree best bin first: a priority queue holds the branches seen so far, nearest
first.  Every leaf it reaches opens that leaf's block, until the open blocks hold enough vectors.
How many are enough is measured: for some queries the true neighbours are found by
brute force over all rows, and the walk widens until the wanted share of them lies in open
blocks.  Those queries are drawn twice, from all and from different leaves, so that rare vectors
are served as well as common ones.

Vectors get one more component that makes their norms equal, so the nearest by
distance is the largest by inner product.  Queries travel in crowds, once per block; a block
with very many visitors is compared by several tasks.

Vectors that are NULL, zero, of another length than most, or hold NULL or
non-finite components take no part.  A repeated query id is asked once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

SAMPLE = 30_000
BRANCHES = 12
LEAF = 200
BLOCK = 4_000
#: Queries that travel together, and most crowds that one task compares with a block.
CROWD, CROWDS = 500, 40
RECALL = 0.97
TRIALS = 100


class Tree:
    """Nested clusters: ``centres[i]`` are the centres of node i's children ``kids[i]``; a leaf has none."""

    def __init__(self) -> None:
        self.centres: list[np.ndarray | None] = []
        self.kids: list[list[int]] = []

    def grow(self, points: np.ndarray, leaf: float, rng: np.random.Generator) -> int:
        node = len(self.kids)
        self.centres.append(None)
        self.kids.append([])
        if len(points) <= max(leaf, BRANCHES):
            return node
        centres = points[rng.choice(len(points), BRANCHES, replace=False)]
        for _ in range(8):
            of = _nearest(points, centres)
            centres = np.stack([points[of == k].mean(axis=0) if (of == k).any() else centres[k] for k in range(BRANCHES)])
        of = _nearest(points, centres)
        used = [k for k in range(BRANCHES) if (of == k).any()]
        if len(used) > 1:  # else all points are the same
            self.centres[node] = centres[used]
            self.kids[node] = [self.grow(points[of == k], leaf, rng) for k in used]
        return node

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        out = np.zeros(len(points), np.int32)
        line = [(0, np.arange(len(points)))]
        while line:
            node, rows = line.pop()
            if not self.kids[node]:
                out[rows] = node
            elif len(rows):
                of = _nearest(points[rows], self.centres[node])
                line += [(kid, rows[of == k]) for k, kid in enumerate(self.kids[node])]
        return out

    def visit(self, point: np.ndarray) -> Iterator[int]:
        """Leaves from the most to the least promising."""
        line = [(0.0, 0)]
        while line:
            _, node = heapq.heappop(line)
            if not self.kids[node]:
                yield node
                continue
            for far, kid in zip(((self.centres[node] - point) ** 2).sum(axis=1).tolist(), self.kids[node]):
                heapq.heappush(line, (far, kid))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


def _lifted(vectors: np.ndarray, top: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(0, top - (vectors ** 2).sum(axis=1)))
    return np.hstack([vectors, rest[:, None]])


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors per query, best first, ties by id; -inf where there are fewer.

    A fast product finds who may be among the best; their scores are then summed one by one, so that equal
    vectors get equal scores.
    """
    best = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    slack = 1e-9 * np.sqrt((queries ** 2).sum(axis=1) * (vectors ** 2).sum(axis=1).max(initial=0))
    least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    for i, row in enumerate(rough):
        near = np.flatnonzero((row >= least[i] - slack[i]) & (row > -np.inf))
        scores = np.einsum("d,vd->v", queries[i], vectors[near])
        order = np.lexsort((ids[near], -scores))[:k]
        best[0][i, :len(order)], best[1][i, :len(order)] = ids[near][order], scores[order]
    return best


def _packed(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def _compared(asked: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the k best vectors in the blocks that queries ask for.

    ``asked`` has a row per ``crowd`` and ``block`` with the packed ids and vectors of the queries.
    """
    sizes = asked.groupBy("block").agg(F.ceil(F.count("*") / CROWDS).alias("parts"))
    left = asked.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("crowd"), "parts"))
    right = placed.select("block", "id", "v").join(sizes, "block").select(
        "block", "id", "v", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))

    def compare(asking: pa.Table, there: pa.Table) -> pa.Table:
        rows = []
        if asking.num_rows and there.num_rows:
            vectors, ids = _matrix(there["v"]), there["id"].to_numpy()
            for crowd, own, points in zip(*(asking[c].to_pylist() for c in ("crowd", "ids", "vectors"))):
                own = np.frombuffer(own, np.int64)
                found = _best(np.frombuffer(points).reshape(len(own), -1), own, vectors, ids, k)
                rows.append({"crowd": crowd, "ids": _packed(own), "found": _packed(found[0]), "scores": _packed(found[1])})
        return pa.Table.from_pylist(rows, found_as)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for b in batches:
            for own, found, scores in zip(*(b[c].to_pylist() for c in ("ids", "found", "scores"))):
                for q, f, s in zip(np.frombuffer(own, np.int64).tolist(), np.frombuffer(found, np.int64).reshape(-1, k),
                                   np.frombuffer(scores).reshape(-1, k)):
                    if q in best:
                        f, s = np.concatenate([best[q][0], f]), np.concatenate([best[q][1], s])
                        order = np.lexsort((f, -s))[:k]
                        f, s = f[order], s[order]
                    best[q] = f, s
        if best:
            found, scores = (np.stack(x) for x in zip(*best.values()))
            there = scores > -np.inf
            rank = np.broadcast_to(np.arange(1, k + 1, dtype=np.int32), there.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.repeat([*best], there.sum(axis=1)), rank[there], found[there], scores[there])],
                ["query_id", "rank", "id", "score"])

    found_as = pa.schema({"crowd": pa.int64(), "ids": pa.binary(), "found": pa.binary(), "scores": pa.binary()})
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        compare, "crowd long, ids binary, found binary, scores binary")
    return found.groupBy("crowd").applyInArrow(merge, "query_id long, rank int, id long, score double")


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
           vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, the neighbour's id and ``score`` for every query's k nearest found."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    double = F.col(vector_col).cast("array<double>")
    real = ~F.exists(double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.aggregate(double, F.lit(0.0), lambda a, x: a + x * x)
    rows = vectors.where(F.col(id_col).isNotNull() & real).select(
        F.col(id_col).cast("long").alias("id"), double.alias("v"), norm.alias("norm"),
        is_query.alias("asks")).where("norm > 0")
    usual = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    empty = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    if usual is None:
        return empty
    rows = rows.where(F.size("v") == usual.d)
    total, top = rows.agg(F.count("*"), F.max("norm")).first()

    def drawn(most: int, of: DataFrame, n: int, seed: int) -> list:
        return of.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) < min(1.0, most / max(n, 1)) * (1 << 30)
                        ).orderBy("id").select("id", "v").collect()

    sample = np.array([r.v for r in drawn(SAMPLE, rows, total, 1)]).reshape(-1, usual.d)
    tree = Tree()
    tree.grow(_lifted(sample, top), LEAF * len(sample) / total, np.random.default_rng(0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaf = tree.leaves(_lifted(_matrix(b["v"]), top)) if b.num_rows else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([b["id"], b["v"], b["asks"], pa.array(leaf)], ["id", "v", "asks", "leaf"])

    homes = rows.select("id", "v", "asks").mapInArrow(
        place, "id long, v array<double>, asks boolean, leaf int").checkpoint()
    # one row per leaf of a tree that the sample bounds
    blocks = Blocks(tree, {r.leaf: r.n for r in homes.groupBy("leaf").agg(F.count("*").alias("n")).collect()})
    plan = spark.createDataFrame([(leaf, *span) for leaf, span in blocks.of.items()], "leaf int, first long, pieces long")
    placed = homes.join(plan, "leaf").select(
        "id", "v", "asks", "leaf", (F.col("first") + F.pmod(F.xxhash64("id"), "pieces")).alias("block")).checkpoint()
    queries = placed.where("asks").dropDuplicates(["id"])
    count = queries.count()
    if not count:
        return empty
    one_per_leaf = queries.groupBy("leaf").agg(F.min("id").alias("id"), F.min_by("v", "id").alias("v"))
    trials = [drawn(TRIALS, queries, count, 2), drawn(TRIALS, one_per_leaf, len(blocks.of), 3)]
    enough = _enough_vectors(placed, blocks, trials, k, recall)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, CROWD):
                crowd = b.slice(at, CROWD)
                ids, points, asked = crowd["id"].to_numpy(), _matrix(crowd["v"]), {}
                for i, point in enumerate(points):
                    for block, _ in blocks.opened(point, enough):
                        asked.setdefault(block, []).append(i)
                yield from _asking(asked, ids, points)

    asked = queries.select("id", "v").repartition(-(-count // (4 * CROWD))).mapInArrow(walk, _ASKED).checkpoint()
    return _compared(asked, placed, k).withColumnRenamed("id", id_col)


_ASKED = "block long, crowd long, ids binary, vectors binary"


def _asking(asked: dict[int, list[int]], ids: np.ndarray, points: np.ndarray) -> Iterator[pa.RecordBatch]:
    for block, who in asked.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([int(ids[0])]), pa.array([_packed(ids[who])]), pa.array([_packed(points[who])])],
            ["block", "crowd", "ids", "vectors"])


class Blocks:
    """Leaves side by side in the tree, joined to blocks of about equal size; a large leaf is cut into several.

    ``of`` has each leaf's first block and its number of blocks.
    """

    def __init__(self, tree: Tree, sizes: dict[int, int]):
        self.tree, self.of, self.sizes = tree, {}, [0]
        for leaf in sorted(sizes):  # nodes are numbered from left to right
            pieces = -(-sizes[leaf] // BLOCK)
            if self.sizes[-1] and self.sizes[-1] + sizes[leaf] > BLOCK:
                self.sizes.append(0)
            self.of[leaf] = len(self.sizes) - 1, pieces
            self.sizes[-1] += sizes[leaf] // pieces
            self.sizes += [sizes[leaf] // pieces] * (pieces - 1)

    def opened(self, point: np.ndarray, enough: float) -> Iterator[tuple[int, int]]:
        """Blocks in the order a query opens them, each with the number of vectors seen by then."""
        seen, open_ = 0, set()
        for leaf in self.tree.visit(np.append(point, 0.0)):
            first, pieces = self.of.get(leaf, (0, 0))
            new = [b for b in range(first, first + pieces) if b not in open_]
            seen += sum(self.sizes[b] for b in new)
            open_.update(new)
            yield from ((b, seen) for b in new)
            if seen >= enough or len(open_) == len(self.sizes):
                return


def _enough_vectors(placed: DataFrame, blocks: Blocks, trials: list[list], k: int, recall: float) -> int:
    """The fewest vectors to see that reach ``recall``, for queries whose true neighbours are known.

    ``trials`` are queries drawn from all, then queries drawn from different leaves; both must reach it.
    """
    vectors = {r.id: r.v for group in trials for r in group}
    ids, points = np.array([*vectors]), np.array([*vectors.values()])

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield from _asking(dict.fromkeys(b["block"].to_pylist(), list(range(len(ids)))), ids, points)

    true = _compared(placed.select("block").distinct().mapInArrow(ask_all, _ASKED), placed, k)
    lies = true.join(placed.select("id", "block"), "id").select("query_id", "block").collect()
    orders = {q: dict(blocks.opened(p, float("inf"))) for q, p in zip(ids.tolist(), points)}
    needed: dict[int, list[int]] = {}
    for r in lies:
        needed.setdefault(r.query_id, []).append(orders[r.query_id][r.block])
    most = k + 1  # the query itself may be among those seen
    for group in trials:
        seen = sorted(n for r in group for n in needed.get(r.id, []))
        if seen:
            most = max(most, seen[min(len(seen) - 1, int(recall * len(seen)))])
    return most


def neighbour_report(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest of every vector whose id is divisible by 20."""
    return search(embeddings, F.col("vec_id") % 20 == 0)
