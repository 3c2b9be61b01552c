"""The corpus operators applied to the tables of a data folder.

Each function takes a session and a folder with the Parquet tables
``documents``, ``labels``, ``pages`` and ``benchmark``, works on every row and
returns one small row per document, page or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import (
    classifier, decontamination, fill_middle, filter_audit, language_id, language_model, line_dedup, mixing,
    quality_rules, simhash, url_rules, warc)
from wayfarer.llm.columns import staged, words

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.filter_urls(table(spark, folder, "pages"), URL_RULES)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    statistics = staged(
        quality_rules.text_statistics(table(spark, folder, "documents")), "text-statistics")
    rules = quality_rules.learn_rules(statistics, table(spark, folder, "labels"))
    return quality_rules.judge(statistics, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of lines deleted as repeats and the characters left."""
    return line_dedup.dedup_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_deleted_lines", F.length("text").alias("n_chars_left"), "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix(table(spark, folder, "documents"), mixing.cyclic_weights()).select(
        "doc_id", "size", "source_size", "target", "taken", "parts")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), words_per_shingle=4, max_bits=4)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, for every document.

    Labels of every fifth document (by a checksum of its id) are held out.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    vectors, network = classifier.fit(docs, labels.where(~held))
    return classifier.score(docs, vectors, network).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item whose text it has."""
    return decontamination.find_items(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")).select("doc_id", "item_id", "containment")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to compressed WARC files and describe the records read back from them."""
    return warc.archive(spark, table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a language model and by word counts.

    Every seventh document (by a checksum of its id) is held out of the training.
    """
    docs = table(spark, folder, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return language_model.score(docs, docs.where(~held)).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, judged by its text alone.

    Every fourth document (by a checksum of its id) is held out of the training.
    """
    docs = table(spark, folder, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    filters = language_id.fit(docs.where(~held))
    return language_id.identify(docs, filters).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def rearranged_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with checksums of the new and the restored text."""
    made = fill_middle.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    original = fill_middle.restored(F.col("text"), F.col("form"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256"))


def filter_checks() -> dict[str, Column]:
    """Checks of a text, each true for texts that fail it: A short, B repetitive, C capitals, D symbols."""
    text = F.coalesce("text", F.lit(""))
    found = words(text)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(found) < 50,
        "B": 100 * F.size(F.array_distinct(found)) < 65 * F.size(found),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source's documents, in every order they can be applied in.

    Four check the text (see :func:`filter_checks`); the fifth, E, removes
    documents whose text one with a smaller id has too.
    """
    checks = filter_checks()
    rows = filter_audit.numbered(table(spark, folder, "documents"), F.col("source"), checks)
    filters = [*checks, "E"]
    failing = filter_audit.failing_ids(rows, {"E": filter_audit.later_copies(rows)}, filters)
    return filter_audit.audit(rows, failing, table(spark, folder, "labels"), filters)
