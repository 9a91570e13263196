"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each set if more than half of its word
shingles have that bit set in their XXH64 hash.  Documents link when their
fingerprints differ in few bits; links are followed to components.

Candidates come from an embedding that never overstates the bit distance: each
fingerprint is cut into two-bit segments and mapped to the number of bits set in
each.  The Manhattan distance of two such vectors is at most the bit distance.
So two fingerprints within ``d`` bits agree on the counts of all but ``d`` of
``d + 2`` strips of segments, and meet in a grid cell made of two whole strips.
Within a cell the bit distance is checked exactly.

A document without words has fingerprint zero and links like any other.  Rows
with equal texts share a fingerprint; a component without any id has a NULL id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.components import components
from starmart.llm.rows import numbered_matches
from starmart.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SEGMENTS = 32
_BLOCK = 1 << 16


def fingerprint(text: str | None, words_in_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as an unsigned number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    k = min(words_in_shingle, len(words))
    starts = np.concatenate(([0], ends[:len(words) - k]))
    stops = ends[k - 1:] - 1
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _BLOCK):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in
                           zip(starts[at:at + _BLOCK].tolist(), stops[at:at + _BLOCK].tolist())], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per row its id, ``content`` (a hash of the text) and ``fingerprint`` (bigint)."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"),
                       F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words_in_shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["content"], pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["id", "content", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, content bigint, fingerprint bigint").withColumnRenamed(
        "id", id_col)


def _counts(bits: Column) -> Column:
    """Bits set in each two-bit segment, packed into the same place."""
    odd = F.lit(0x5555555555555555)
    one, two = bits.bitwiseAND(odd), F.shiftrightunsigned(bits, 1).bitwiseAND(odd)
    return one.bitwiseXOR(two).bitwiseOR(F.shiftleft(one.bitwiseAND(two), 1))


def _cells(prints: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint once per cell: the segment counts of two whole strips."""
    edges = [round(i * SEGMENTS / (distance + 2)) * 2 for i in range(distance + 3)]
    strips = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    signed = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(strips, 2)]
    cells = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
                      for i, m in enumerate(signed)])
    return (prints.withColumn("counts", _counts(F.col("fingerprint")))
            .select("fingerprint", *[c for c in prints.columns if c != "fingerprint"],
                    F.explode(cells).alias("c")).select("*", "c.*").drop("c"))


def _close(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def group_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``node`` and ``root`` for every fingerprint that links to another.

    ``prints`` holds distinct fingerprints.  Large groups of near copies would give
    a link for every pair, so links are found in two steps: first each
    fingerprint is compared with the smallest and the largest of each of its
    cells, which joins dense groups, then all others in its cells, where only
    fingerprints still in different groups link.  No link is lost.
    """
    checkpoint_root(prints.sparkSession)
    placed = _cells(prints.select("fingerprint"), distance)
    ends = placed.groupBy("pair", "cell").agg(
        F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high")
    first = placed.join(ends, ["pair", "cell"])
    links = first.select("fingerprint", F.explode(F.array("low", "high")).alias("end")).where(
        _close("fingerprint", "end", distance))
    groups = components(links.select(F.col("fingerprint").alias("a"), F.col("end").alias("b"))).checkpoint()

    labelled = prints.select("fingerprint").join(
        groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))
    rows = _cells(labelled, distance)
    a, b = rows.alias("a"), rows.alias("b")
    met = a.join(b, (F.col("a.pair") == F.col("b.pair")) & (F.col("a.cell") == F.col("b.cell"))
                 & (F.col("a.root") < F.col("b.root"))
                 & _close("a.fingerprint", "b.fingerprint", distance))
    more = met.select(F.col("a.root").alias("a"), F.col("b.root").alias("b")).distinct()
    known = groups.select(F.col("node").alias("a"), F.col("root").alias("b"))
    return components(known.unionByName(more))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_in_shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row its id, ``content``, ``fingerprint``, ``component_id`` and ``root``.

    ``component_id`` is the smallest id the row reaches, ``root`` a fingerprint that names its component.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, words_in_shingle).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")).checkpoint()
    groups = group_fingerprints(prints, distance).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return rows.join(named, "fingerprint").select(id_col, "content", "fingerprint", "component_id", "root")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Fingerprints as 16 hex digits with the component each document belongs to."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: the smallest id of each component stays.

    Rows that repeat an id leave one row; without an id, one row of each
    component stays.
    """
    found = near_duplicates(docs, id_col, text_col)
    first = Window.partitionBy("component_id", "component_root").orderBy("content")
    chosen = (found.where(F.col(id_col).eqNullSafe(F.col("component_id")))
              .withColumn("component_root", F.when(F.col(id_col).isNull(), F.col("root")))
              .dropDuplicates([id_col, "content"])
              .withColumn("n", F.row_number().over(first)).where("n = 1")
              .select(F.col(id_col).alias("key_id"), F.col("content").alias("key_content")))
    return numbered_matches(docs, chosen, id_col, text_col).where("nth = 1").select("row.*")
