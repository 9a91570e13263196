"""Likeness to trusted text is learned from all trusted documents."""

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import rules


def test_every_trusted_document_counts(spark):
    """If all documents are trusted, both distributions are the same, also for n-grams of one document."""
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    assert np.allclose(rules.learn_ratios(docs, docs.select("doc_id").union(docs.select("doc_id"))), 0)
    some = rules.learn_ratios(docs, docs.where("doc_id < 5").select("doc_id"))
    assert some.max() > 0 > some.min()
