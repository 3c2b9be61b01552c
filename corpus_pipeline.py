"""Corpus preparation in five stages, from raw documents to a training mix.

Each stage is ``(name, function)``; a function takes a session, the documents
left by the stage before and the folder with the other tables, and returns
documents. :func:`run` writes each stage's result as a table in the session's
shared folder and reads it for the next, so a lost executor costs one stage at most.

Rows with null columns, empty texts and repeated rows pass like any others;
each stage's operator states what becomes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from wayfarer.llm.columns import row_key, staged
from wayfarer.llm.queries import table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base checks and the rules learned from ``labels``."""
    key = row_key("doc_id", "text").alias("_key")
    statistics = staged(quality_rules.text_statistics(
        docs.select("doc_id", "text", key), ("doc_id", "_key")), "text-statistics")
    rules = quality_rules.learn_rules(statistics, table(spark, sf_dir, "labels"))
    kept = quality_rules.judge(statistics, rules).where("kept").select("_key").distinct()
    return docs.select(F.struct("*").alias("_row"), key).join(kept, "_key", "left_semi").select("_row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document, or an earlier part of the same one, has."""
    return line_dedup.dedup_lines(docs, count=None)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return simhash.keep_one(docs, words_per_shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that have the text of a ``benchmark`` item."""
    return decontamination.without_items(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add which words a mix by source weights takes of each document; leave out those it takes nothing of."""
    return mixing.mix(docs, mixing.cyclic_weights()).where(F.col("taken") > 0)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
