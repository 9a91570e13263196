"""The stages from raw documents to token ids, one after another."""

import os

import pytest

import corpus_pipeline

EXTRA = ("n", "nth", "copies", "times", "again", "key_id", "row_content", "row", "content", "root")


def test_stages_keep_columns_of_any_name_and_make_tokens(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    # made up for the test, the credential too
    texts = [" ".join(f"t{i}w{k}" for k in range(60)) for i in range(40)]
    texts[1] = texts[0]
    texts[2] += " password=madeUpForThisTest1"
    rows = [(i, t, "en", "web" if i % 3 else None, *(f"{c}{i}" for c in EXTRA)) for i, t in enumerate([*texts, "", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(
        f"`{c}` string" for c in EXTRA))
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    at = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, folder)
        assert at.columns == docs.columns, name
        at.write.parquet(f"{folder}/{name}")
        at = spark.read.parquet(f"{folder}/{name}")
        got = at.collect()
        assert got and all(r[c] == f"{c}{r.doc_id}" for r in got for c in EXTRA), name
        assert name == "quality" or 1 not in {r.doc_id for r in got}
    assert not any("madeUpForThisTest1" in (r.text or "") for r in got)
    tokens = corpus_pipeline.run(spark, folder)
    assert "text" not in tokens.columns
    assert sorted(r.doc_id for r in tokens.collect()) == sorted(r.doc_id for r in got)
