"""Quality rules: repetition, length, and likeness to trusted text.

Likeness is a log-likelihood ratio of hashed character n-grams: how much more likely
a text's n-grams are under the trusted documents than under the whole corpus, per
n-gram.  Both distributions are counted over all documents given for them, in a
fixed number of buckets.  Every document is judged by the same threshold.

A NULL text has no words.  A text without n-grams scores 0.  Without trusted documents
every ratio is 0, so that only the plain rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import summed_counts

BUCKETS = 1 << 16
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Lowest mean log ratio per n-gram of a document that is kept.
THRESHOLD = -0.25
_SPACE, _SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"


def buckets(text: str) -> np.ndarray:
    """Bucket of every run of three bytes in a text."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.int64)
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    n = len(words)
    if n < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k:n - 2 + k] |= again
    return int(covered.sum())


def measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (len(words), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def count_buckets(texts: DataFrame) -> np.ndarray:
    """N-grams of all texts by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals += np.bincount(buckets(text.as_py() or ""), minlength=BUCKETS)
        yield totals

    return summed_counts(texts, run, BUCKETS)


def learn_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log ratio of each bucket's probability in trusted documents to that in all ``docs``.

    ``trusted`` holds ids; every document with one of them counts.
    """
    ids = trusted.select(F.col(id_col).cast("string").alias("id")).distinct()
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    raw = count_buckets(rows.select("text"))
    # the ids grow with the corpus, so the join is the same at every size
    target = count_buckets(rows.join(ids.hint("merge"), "id", "left_semi").select("text"))
    ratios, used = np.zeros(BUCKETS), raw > 0
    if target.any():
        # the corpus is the target's prior, with the weight of one n-gram per bucket
        share = raw[used] / raw.sum()
        ratios[used] = np.log((target[used] + used.sum() * share) / (target.sum() + used.sum()) / share)
    return ratios


def judge(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
          threshold: float = THRESHOLD) -> DataFrame:
    """Per row its id, the measures, ``base_failed``, ``kept`` and ``likeness``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, likeness = np.zeros((5, batch.num_rows), np.int64), np.zeros(batch.num_rows)
            for i, value in enumerate(batch["text"]):
                text = value.as_py() or ""
                found[:, i] = measures(text)
                grams = buckets(text)
                likeness[i] = ratios[grams].mean() if len(grams) else 0.0
            failed = (found[0] < MIN_WORDS) | (found[4] > MAX_REPEATED * found[0])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *map(pa.array, found), pa.array(failed),
                 pa.array(~failed & (likeness >= threshold)), pa.array(likeness)],
                ["id", *names, "base_failed", "kept", "likeness"])

    kind = rows.schema["id"].dataType.simpleString()
    fields = ", ".join(f"{n} bigint" for n in names)
    return rows.mapInArrow(run, f"id {kind}, {fields}, base_failed boolean, kept boolean, likeness double"
                           ).withColumnRenamed("id", id_col)


def rules_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents judged, with those labelled good and harmless as the trusted ones."""
    return judge(docs, learn_ratios(docs, labels.where("quality = 1 and toxic = 0")))
