"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent 1- to 3-grams of a language's words, padded
with a mark at both ends.  A document's own list holds its most frequent n-grams, known to
a profile or not, and is compared with every profile: each n-gram costs the difference of its
two ranks, or the length of the profile if it is missing there.  The language with the least total cost wins; ties go to the
name that sorts first.

A text without a letter, and any text when nothing was learned, is ``und``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.rows import remainder

PROFILE = 400
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_MARK = ord("_")
#: Characters counted at once; longer texts are counted in pieces.
_PIECE = 1 << 20
#: An n-gram's code holds its up to three code points, first one highest, so codes sort as texts do.
_BITS = 21


def code_of(gram: str) -> int:
    return sum(ord(c) << _BITS * (2 - i) for i, c in enumerate(gram))


def gram_of(code: int) -> str:
    points = (code >> _BITS * 2, code >> _BITS & (1 << _BITS) - 1, code & (1 << _BITS) - 1)
    return "".join(chr(c) for c in points if c)


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams of all words, ascending, and how often each occurs."""
    # one mark between words, so that it ends one and starts the next; n-grams across it are left out
    marked = "_" + _NOT_LETTERS.sub("_", text.lower()) + "__"
    found = []
    for at in range(0, len(marked) - 2, _PIECE):
        a = np.frombuffer(marked[at:at + _PIECE + 2].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        first, second, third = a[:-2], a[1:-1], a[2:]
        one = first << _BITS * 2
        two = one | second << _BITS
        letter = second != _MARK
        found.append(np.unique(np.concatenate(
            [one[first != _MARK], two[letter | (first != _MARK)], (two | third)[letter]]), return_counts=True))
    if len(found) == 1:
        return found[0]
    codes, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return codes, np.bincount(place, np.concatenate([f[1] for f in found])).astype(np.int64)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE) -> dict[str, dict[str, int]]:
    """Ranks of the ``size`` most frequent n-grams of each language, over all rows given.

    Tasks send n-gram totals per batch; what reaches the caller is ``size`` rows for
    each language named in the table.
    """
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                texts[lang].append(text.as_py())
            for lang, own in texts.items():
                codes, n = count_grams("\n".join(own))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(codes), pa.array(n)], ["lang", "gram", "n"])

    totals = rows.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    top = totals.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= size)
    profiles: dict[str, dict[str, int]] = defaultdict(dict)
    for r in top.select("lang", "gram", "rank").collect():
        profiles[r.lang][gram_of(r.gram)] = r.rank - 1
    return dict(sorted(profiles.items()))


def identify(docs: DataFrame, profiles: dict[str, dict[str, int]], id_col: str = "doc_id",
             text_col: str = "text", size: int = PROFILE) -> DataFrame:
    """Per row its id, ``lang_pred`` and ``score``: 1 for a perfect match of ranks, 0 for none."""
    names = list(profiles)
    known = np.array(sorted({code_of(g) for p in profiles.values() for g in p}), np.int64)
    ranks = np.array([[p.get(gram_of(c), -1) for c in known.tolist()] for p in profiles.values()]).reshape(len(names), len(known))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def predict(text: str) -> tuple[str, float]:
        if not len(known) or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        codes, n = count_grams(text)
        own = codes[np.argsort(-n, kind="stable")[:size]]
        at = np.searchsorted(known, own).clip(max=len(known) - 1)
        there = np.where(known[at] == own, ranks[:, at], -1)
        cost = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).sum(axis=1)
        best = int(cost.argmin())
        return names[best], 1 - cost[best] / (size * len(own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def is_held_out(id_col: str = "doc_id") -> Column:
    return remainder(id_col, 4) == 2


def language_report(docs: DataFrame) -> DataFrame:
    """Languages of all documents, learned from those not held out."""
    found = identify(docs, learn_profiles(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
