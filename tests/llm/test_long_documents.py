"""The mix takes documents of every length."""

from pyspark.sql import functions as F

from starmart.llm import mixing


def test_documents_longer_than_a_quota_keep_their_share(spark):
    def source(name, first, count, words):
        return spark.range(first, first + count).select(
            F.col("id").alias("doc_id"), F.repeat(F.lit("w "), words).alias("text"), F.lit(name).alias("source"))

    docs = source("a", 0, 400, 1000).union(source("b", 1000, 400, 1000)).union(source("c", 2000, 75, 12_000))
    target = mixing.mix_report(docs).where("doc_id >= 2000").first().target
    got = mixing.mixed_documents(docs).where("source = 'c'").count() * 12_000
    assert 0.5 * target < got < 1.5 * target
