"""MinHash fingerprints against a plain version in Python, and their estimates against true similarities."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from starmart.llm import minhash


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def hashed(numbers, size=8):
    """Spark's XXH64 of whole numbers, each seeded by the hash before it."""
    seed = 42
    for n in numbers:
        seed = xxhash.xxh64_intdigest(n.to_bytes(size, "little", signed=True), seed)
    return signed(seed)


def plain_fingerprint(text):
    words = [signed(xxhash.xxh64_intdigest(w.encode(), 42)) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    hashes = [hashed(words[i:i + 5]) for i in range(max(1, len(words) - 4))]
    bins = {}
    for h in sorted(hashes, reverse=True):
        bins[(h >> 57) + 64] = h
    digits = ""
    for i in range(128):
        if i in bins:
            at = i
        else:
            at = min((hashed([i, j], 4) & -128) | j for j in bins) & 127
        digits += f"{bins[at] & 255:02x}"
    return digits


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_fingerprints_and_estimates(spark):
    draw = random.Random(4)
    texts = [" ".join(f"w{draw.randint(0, 9999)}" for _ in range(draw.choice([1, 4, 6, 60, 400, 900]))) for _ in range(60)]
    # odd rows: no text, no words, one word, white space of all kinds, characters of several bytes
    texts += [None, "", " \n\t ", "one", "é\x0bü ß 日本語 a\tb  c d"]
    edited = [(t or "")[:len(t or "") * 3 // 4] + " and another end" for t in texts]
    rows = [(5, t, e, "x") for t, e in zip(texts, edited)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edited string, fingerprint string")
    one, other = (minhash.fingerprint(F.col(c)) for c in ("text", "edited"))
    got = df.select("text", "edited", minhash.as_text(one).alias("own"), minhash.likeness(one, other).alias("near"),
                    minhash.likeness(one, one).alias("same")).collect()
    for r in got:
        a, b = shingles(r.text), shingles(r.edited)
        assert r.own == plain_fingerprint(r.text)
        assert r.same == 1 and 0 <= r.near <= 1 and abs(r.near - len(a & b) / len(a | b)) < 0.25
    assert sorted(r.fingerprint for r in minhash.fingerprints(df).collect()) == sorted(r.own for r in got)
    assert minhash.fingerprints(df.limit(0)).collect() == []
