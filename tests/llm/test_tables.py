"""Operators on whole tables, against brute force on small ones."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import cotraining, mixing, neighbours, simhash
from starmart.llm.components import components


def plain_groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(10, 60)] + [(7, 7), (10, 7)]
    got = dict(components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    nodes = {n for link in chain + star for n in link}
    assert got == plain_groups(nodes, chain + star)
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_fingerprint_groups_lose_no_link(spark):
    """Chains and dense groups of near fingerprints, found as by comparing all pairs."""
    draw = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        at = draw.getrandbits(64)
        for _ in range(25):
            prints.add(at)
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                at ^= 1 << bit
    values = [int(np.uint64(p).astype(np.int64)) for p in sorted(prints)]
    near = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    want = plain_groups(values, near)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {v: v for v in values} | dict(simhash.group_fingerprints(df).collect())
    assert got == want


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (5, text), (9, text + " more"), (2, "other text entirely"), (None, None), (1, ""), (8, "third one here")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(df).collect()) == [1, 2, 5, 8]
    assert simhash.keep_one_of_each(df.limit(0)).collect() == []


@pytest.fixture(scope="module")
def sized(spark):
    draw = random.Random(1)
    rows = [(i, " ".join("w" * draw.randint(1, 400)), f"s{min(4, i % 9)}") for i in range(900)]
    rows += [(i, "a b c", "tiny") for i in (1000, 1000)] + [(2000, None, None), (2001, "", "empty"), (2002, "x y", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_the_mix_meets_its_targets(spark, sized):
    rows = mixing.mix_report(sized).join(sized.select("doc_id", "source").distinct(), "doc_id").toPandas()
    assert (rows.taken <= 3 * rows["size"]).all() and (rows.taken >= 0).all()
    per = rows.fillna({"source": "~"}).groupby("source").agg({"size": "sum", "taken": "sum", "target": "first", "source_size": "first"})
    assert (per["size"] == per.source_size)[["s0", "s4", "~", "empty"]].all()
    assert abs(per.target.sum() - per["size"].sum()) < 1e-6 * per["size"].sum() + 1e-6
    large = per[per["size"] > 1000]
    assert (abs(large.taken - large.target) <= 0.01 * large.target + 32).all()
    again = mixing.mix_report(sized).toPandas()
    key = ["doc_id", "size", "taken"]
    assert sorted(map(tuple, again[key].values)) == sorted(map(tuple, mixing.mix_report(sized).toPandas()[key].values))


def test_quotas_are_the_highest_quotients(spark):
    shares = [(f"s{i}", 0, 10_000, s) for i, s in enumerate([531.0, 252.5, 88.1, 40.9, 40.9, 17.3, 7.9, 3.3])]
    got = {r.source: r.blocks for r in mixing.shard_quotas(
        spark.createDataFrame(shares, "source string, shard long, shard_size long, share double")).collect()}
    seats = round(sum(s[3] for s in shares) / mixing.BLOCK_TOKENS)
    won = dict.fromkeys((s[0] for s in shares), 0)
    for _ in range(seats):
        won[max(shares, key=lambda s: s[3] / (2 * won[s[0]] + 1))[0]] += 1
    assert got == won


def test_mixed_documents_repeat_whole_rows(spark, sized):
    out = mixing.mixed_documents(sized)
    assert out.columns == sized.columns
    assert out.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 6  # one id has two rows
    assert mixing.mixed_documents(sized.limit(0)).collect() == []


def test_neighbours_found_and_scored(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(20, 16))
    table = [(i, (centres[i % 20] + 0.3 * draw.normal(size=16)).astype(np.float32).tolist()) for i in range(3000)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [None] * 16), (9060, [float("nan")] * 16), (9080, [1.0])]
    same = [(10_000 + i, table[0][1]) for i in range(50)]
    df = spark.createDataFrame(table + odd + same, "vec_id long, embedding array<float>")
    got = neighbours.neighbour_report(df).toPandas().sort_values(["query_id", "rank"])
    ids = np.array([i for i, _ in table + same])
    vectors = np.array([v for _, v in table + same])
    hits = 0
    for q in ids[ids % 20 == 0]:
        scores = np.einsum("d,vd->v", vectors[ids == q][0], vectors)
        scores[ids == q] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:20]]
        mine = got[got.query_id == q]
        assert mine["rank"].tolist() == list(range(1, 21))
        assert np.allclose(mine.score, scores[[np.flatnonzero(ids == v)[0] for v in mine.vec_id]], atol=1e-12)
        hits += len(set(best) & set(mine.vec_id))
    assert hits >= 0.9 * 20 * (ids % 20 == 0).sum()
    assert neighbours.neighbour_report(df.limit(0)).collect() == []


def test_co_training_on_held_out_labels(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = cotraining.train(docs, labels.where(~held))
    got = cotraining.classify(docs, model).join(labels.where(held).select("doc_id", F.col("quality").alias("good")), "doc_id")
    right = got.where(F.col("kept") == (F.col("good") == 1)).count()
    assert right > 0.95 * got.count()
    assert cotraining.good_documents(docs, labels.limit(0)).count() == docs.count()
    assert cotraining.classify(docs.limit(0), model).collect() == []
