"""Importance resampling against a plain version in Python."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from starmart.llm import resampling

# Made-up texts: repeated rows, odd characters, no words, and two of the same score apart from their ids.
TEXTS = ["The cat sat on the mat. " * 5, "THE CAT, again & again: " * 9, "Größe café 42 x_y " * 7, "zebra quilt " * 30,
         None, "", "...", "one", "a b c d e f g h i j k l m n o p q r s t", "word\x00word\x7fWORD-x " * 8, "日本 語 " * 12]
TARGET = ["The mat and the cat", "cats, mats", None]


def plain_ngrams(text, longest):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_sample(docs, target):
    count = lambda texts: Counter(crc32(g.encode()) % 10_000 for t in texts for g in plain_ngrams(t, 1)[1])
    s, t = count(x for _, x in docs), count(target)
    big_s, big_t = s.total(), t.total()
    rows = []
    for key, text in docs:
        words, grams = plain_ngrams(text, 1)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000))))
                     for b in (crc32(g.encode()) % 10_000 for g in grams))
        h = int(sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))),
                     len(words) >= 20])
    fits = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): i for i, r in enumerate(fits[:len(fits) // 10], 1)}
    return sorted((*r[:4], ranks.get(id(r), 0)) for r in rows)


def test_sample_equals_the_plain_one(spark):
    docs = [(i, TEXTS[i % len(TEXTS)]) for i in range(400)] + [(7, TEXTS[0])] * 3
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, rank int, score int").repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resampling.resample(df, target)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((*r[:4], r[4] or 0) for r in got.collect()) == plain_sample(docs, TARGET)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert resampling.resample(none, one).collect() == []
    row, = resampling.resample(one, none).collect()
    assert (row.doc_id, row.n_features, row["rank"]) == (None, 2, None)


@pytest.mark.parametrize("text", TEXTS)
def test_spans_of_longer_runs(text):
    n_words, found = resampling.hashed_ngrams(None if text is None else text.encode(), 3)
    words, grams = plain_ngrams(text, 3)
    assert (n_words, sorted(found)) == (len(words), sorted(crc32(g.encode()) % 10_000 for g in grams))
