"""The operators applied to the landed tables; every function takes (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import (bpe, cotraining, language, mixing, neighbours, ppm, resampling, rules, secrets,
                          simhash, webpage)
from starmart.sources.tables import read_table


def find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document, with linked weak parts."""
    return secrets.secret_report(read_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(read_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return webpage.page_text_report(read_table(spark, source_dir, "pages"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document."""
    return ppm.score_report(read_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return cotraining.quality_report(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document."""
    return language.language_report(read_table(spark, source_dir, "documents"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule measures of every document and whether it is kept."""
    return rules.rules_report(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding."""
    return neighbours.neighbour_report(read_table(spark, source_dir, "embeddings"))


def token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's tokens; the vocabulary lies in the folder ``TOKENIZER_DIR``."""
    ranks = bpe.load_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.token_report(read_table(spark, source_dir, "documents"), ranks)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mixing.mix_report(read_table(spark, source_dir, "documents"))


def target_like_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    return resampling.resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
