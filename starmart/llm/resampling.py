"""Choosing documents that look like a target set, by importance resampling.

Every text is described by its word n-grams, hashed into a fixed number of buckets.  A
bucket's gain says how much likelier it is in the target texts than in the corpus, and a
document's weight is the sum of the gains of its n-grams.  Adding Gumbel noise, seeded by the
document's id, and keeping the highest sums draws documents without replacement in proportion
to their importance.

Words are runs of ASCII letters (in lower case), digits and non-ASCII characters.  A text's
separators are collapsed to single spaces; a regular expression that may overlap its own
matches then yields the span of every n-gram directly, so no list of words is built.

A NULL or empty text has no n-grams and weight 0.  A NULL id counts as empty text.  Repeated
rows count, and are drawn, each on its own.  An empty target gives every bucket nearly the same gain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import summed_counts
from starmart.operators.identity import with_dense_identity
from starmart.session import checkpoint_root

BUCKETS = 10_000
LONGEST = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

_PLAIN = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 0x20
               for c in range(256))


def ngram_spans(text: bytes, words: int) -> Iterator[regex.Match]:
    """Every run of ``words`` consecutive words of a text with single spaces."""
    more = rb"(?: [^ ]++){%d}" % (words - 1)
    return regex.finditer(rb"(?<![^ ])[^ ]++" + more + rb"(?![^ ])", text, overlapped=True)


def hashed_ngrams(text: bytes | None, longest: int = LONGEST, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of every n-gram of 1 to ``longest`` words."""
    plain = regex.sub(rb" +", b" ", (text or b"").translate(_PLAIN))
    found = [np.fromiter((crc32(span.group()) % buckets for span in ngram_spans(plain, words)), np.uint32)
             for words in range(1, longest + 1)]
    return len(found[0]), np.concatenate(found)


def hashed_texts(texts: DataFrame, id_col: str | None = "doc_id", text_col: str = "text", longest: int = LONGEST,
                 buckets: int = BUCKETS) -> DataFrame:
    """Per row its id, ``n_words`` and ``grams``, the buckets of its n-grams in two or four bytes each."""
    key = F.col(id_col) if id_col else F.lit(None).cast("long")
    rows = texts.select(key.alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = _kind(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, grams = [], []
            for text in batch["text"]:
                n, found = hashed_ngrams(text.as_py(), longest, buckets)
                words.append(n)
                grams.append(found.astype(kind).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(words, pa.int64()), pa.array(grams, pa.binary())], ["id", "n_words", "grams"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, grams binary")


def _kind(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def count_ngrams(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """N-grams of all hashed texts by bucket."""
    kind = _kind(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for grams in batch["grams"]:
                counts += np.bincount(np.frombuffer(grams.as_py(), kind), minlength=buckets)
        yield counts

    return summed_counts(hashed.select("grams"), run, buckets)


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log ratio of its smoothed shares, rounded down."""
    n = len(corpus)
    of_target, of_corpus = float(target.sum() + n), float(corpus.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((c + 1) * of_target)))
                     for t, c in zip(target.tolist(), corpus.tolist())], np.int64)


def noise(key: object, seed: int = SEED) -> int:
    """A thousandfold Gumbel draw that depends on the id alone."""
    drawn = int(sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def weigh(hashed: DataFrame, gain: np.ndarray, seed: int = SEED) -> DataFrame:
    """Per hashed text its id, ``n_words``, ``n_features``, ``weight`` and ``score``."""
    names, kind = ["id", "n_words", "n_features", "weight", "score"], _kind(len(gain))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [np.frombuffer(g.as_py(), kind) for g in batch["grams"]]
            weight = np.array([gain[g].sum() for g in grams], np.int64)
            drawn = np.array([noise(key, seed) for key in batch["id"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_words"], *map(pa.array, (np.array([*map(len, grams)], np.int64), weight, weight + drawn))],
                names)

    key = hashed.schema["id"].dataType.simpleString()
    return hashed.mapInArrow(run, f"id {key}, " + ", ".join(f"{n} bigint" for n in names[1:]))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Every row's id, ``n_features``, ``weight``, ``score`` and ``rank``; rows that aren't drawn have no rank.

    ``percent`` of the rows with at least ``min_words`` words are drawn.  Ranks come from a
    sort over all tasks: each knows how many rows the tasks before it hold.
    """
    checkpoint_root(docs.sparkSession)
    hashed = hashed_texts(docs, id_col, text_col).checkpoint()  # texts are scanned once
    gain = gains(count_ngrams(hashed_texts(target, None, target_text_col)), count_ngrams(hashed))
    scored = weigh(hashed, gain).withColumnRenamed("id", id_col).withColumn("fits", F.col("n_words") >= min_words).checkpoint()
    drawn = scored.where("fits").count() * percent // 100
    order = [F.desc("fits"), F.desc("score"), F.asc(id_col)]
    line, _ = with_dense_identity(scored.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(), "rank", 1)
    return line.select(id_col, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
