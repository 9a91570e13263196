"""Byte-level BPE: texts to token ids and back.

Texts are cut into pieces by the vocabulary's split pattern, and every piece is
merged on its own: the neighbouring parts with the lowest rank become one, until no
pair has a rank.  A task merges each distinct word it meets once and looks repeats
up.  Nothing is shuffled.  Decoding puts the bytes of the tokens together.

A NULL or empty text has no tokens.  Strings that look like special tokens are
ordinary text.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: How the byte-level vocabularies split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No piece reaches past white space, but for one space before it.
_WORDS = r" ?[^\s]+|\s+(?![^\s])|\s"
_SHORT = 64
_KNOWN_WORDS = 600_000
_NONE = 1 << 31


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a ``.tiktoken`` file at any path Spark can read."""
    lines = (r.value.split() for r in spark.read.text(path).collect() if r.value)
    return {b64decode(token): int(rank) for token, rank in lines}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > _SHORT:
        return _merge_long(piece, ranks)
    rank = ranks.get
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [rank(a + b, _NONE) for a, b in zip(parts, parts[1:])]
    while pairs and (low := min(pairs)) < _NONE:
        i = pairs.index(low)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = rank(parts[i] + parts[i + 1], _NONE)
        if i:
            pairs[i - 1] = rank(parts[i - 1] + parts[i], _NONE)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap of pairs, so that time stays near linear in the length."""
    n = len(piece)
    end, before, after = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
    alive, line = [True] * n, []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < n and (rank := ranks.get(piece[i:end[after[i]]])) is not None:
            heapq.heappush(line, (rank, i, end[after[i]]))

    for i in range(n):
        offer(i)
    while line:
        _, i, stop = heapq.heappop(line)
        if not alive[i] or after[i] >= n or end[after[i]] != stop:
            continue
        gone = after[i]
        alive[gone], end[i], after[i] = False, stop, after[gone]
        if after[i] < n:
            before[after[i]] = i
        offer(i)
        offer(before[i])
    return [ranks[piece[i:end[i]]] for i in range(n) if alive[i]]


class WordIds(dict):
    """Token ids by word; remembers a bounded number of words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        super().__init__()
        self.ranks, self.pieces = ranks, regex.compile(pattern).findall

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(i for p in self.pieces(word) for i in merge(p.encode("utf-8", "replace"), self.ranks))
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = ids
        return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "token_ids",
           pattern: str = PATTERN) -> DataFrame:
    """The same rows with ``ids_col``, the token ids of the whole text."""
    kept = [c for c in docs.columns if c != ids_col]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, words = WordIds(shared.value, pattern), regex.compile(_WORDS).findall
        for batch in batches:
            ids = [np.fromiter(chain.from_iterable(map(known.__getitem__, words(t.as_py() or ""))), np.int32)
                   for t in batch[text_col]]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                [*kept, ids_col])

    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    return source.mapInArrow(run, StructType([*source.schema.fields, StructField(ids_col, ArrayType(IntegerType()))]))


def decode(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for."""
    tokens = [""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.hex()
    table = F.split(F.lit(" ".join(tokens)), " ")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def token_report(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document its number of tokens and digests of the ids and of the decoded bytes."""
    encoded = encode(docs.select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode("token_ids", ranks), 256).alias("decoded_sha256"))
