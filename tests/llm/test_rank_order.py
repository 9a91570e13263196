"""Rank-order profiles against a plain count of every word's n-grams."""

import random
import re
from collections import Counter

import pytest

from starmart.llm import language


def plain_counts(text):
    grams = Counter()
    for word in re.split(r"[\W\d_]+", text.lower()):
        if word:
            padded = f"_{word}_"
            grams.update(word)
            grams.update(padded[i:i + n] for n in (2, 3) for i in range(len(padded) - n + 1))
    return grams


def ranked(grams, size):
    return [g for g, _ in sorted(grams.items(), key=lambda x: (-x[1], x[0]))[:size]]


@pytest.fixture
def rows():
    """Made-up texts of few letters, so that many counts tie."""
    draw = random.Random(5)
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 300))) for letters in ("abc d", "bce, f1", "éüß a𝒳_-") for _ in range(30)]
    return [(i, t, "xyz"[i // 30]) for i, t in enumerate(texts)] + [(90, None, "x"), (91, "12 ²-", None), (92, "q" * 5000, None)]


@pytest.mark.parametrize("piece", [7, 1 << 20])
def test_counts_of_whole_texts(rows, monkeypatch, piece):
    monkeypatch.setattr(language, "_PIECE", piece)
    for _, text, _ in rows:
        codes, n = language.count_grams(text or "")
        assert dict(zip(map(language.gram_of, codes.tolist()), n.tolist())) == plain_counts(text or "")


def test_profiles_and_distances(spark, rows):
    size = 20
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = {lang: {g: i for i, g in enumerate(ranked(sum((plain_counts(t) for _, t, k in rows if k == lang and t), Counter()), size))}
                for lang in "xyz"}
    assert language.learn_profiles(df, size=size) == profiles
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(df, profiles, size=size).collect()}
    for i, text, _ in rows:
        own = ranked(plain_counts(text or ""), size)
        if not any(map(str.isalpha, text or "")):
            assert got[i] == ("und", 0)
            continue
        cost = {k: sum(abs(p[g] - r) if g in p else size for r, g in enumerate(own)) for k, p in profiles.items()}
        best = min(cost, key=cost.get)
        assert got[i] == (best, pytest.approx(1 - cost[best] / (size * len(own))))
