"""Language identification by n-gram filters that hold all languages at once.

Every letter of a text gives an n-gram: the letter with its two neighbours in
the word (or the word's edge). Those that are common in a language enter its
Bloom filter. The filters of all languages are bit-sliced: one table of slots
whose bits stand for languages, so the conjunction of a few slots tells all
languages that have an n-gram. For each text the languages' hits are counted,
corrected for the false positives to expect from how full their filters are,
and the language with most n-grams wins.

The tables hold what counts over all training texts say. Their size has a bound that
doesn't depend on the corpus: an n-gram needs a share of ``MIN_SHARE`` of a
language's n-grams, so no language has more than ``1 / MIN_SHARE`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm import tokens
from wayfarer.llm.columns import staged

UNKNOWN = "und"
HASHES = 3
# An n-gram belongs to a language if it makes up this share of its n-grams,
MIN_SHARE = 1e-5
# and at least this part of the share that it has in the language where it is most common.
MIN_RATIO = 0.2
MAX_LANGUAGES = 4096


def _only_letters(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\p{L}\p{M}]+", " "))


def _grams(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all (non-empty) words as 64-bit numbers, and where each word's begin."""
    signs = np.frombuffer(f" {' '.join(distinct.to_pylist())} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    middle = np.flatnonzero(signs != 32)
    grams = signs[middle - 1] << np.uint64(42) | signs[middle] << np.uint64(21) | signs[middle + 1]
    lengths = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    return grams, np.concatenate([[0], np.cumsum(lengths)[:-1]])


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and how often the n-gram occurs in all texts of the language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                codes, distinct = tokens.coded(tokens.word_lists(texts, _only_letters)[0])
                if not len(codes):
                    continue
                grams, starts = _grams(distinct)
                uses = np.repeat(np.bincount(codes), np.diff(np.append(starts, len(grams))))
                found, place = np.unique(grams, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)),
                     pa.array(np.bincount(place, uses).astype(np.int64))], ["lang", "gram", "n"])

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    return known.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters: bit i of a slot is set if it belongs to an n-gram of language i."""

    languages: list[str]
    slots: np.ndarray  # one row per slot, one column per 64 languages

    def __post_init__(self):
        """The share of unrelated n-grams that each language's filter lets through."""
        full = [np.count_nonzero(self.slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1))
                for i in range(len(self.languages))]
        self.false_share = (np.array(full, np.float64) / len(self.slots)) ** HASHES

    @staticmethod
    def places(grams: np.ndarray, n_slots: int) -> list[np.ndarray]:
        mixed = tokens.scrambled(grams)
        return [(mixed >> np.uint64(21 * i) & np.uint64(n_slots - 1)).astype(np.int64) for i in range(HASHES)]

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilters:
        """Filters for pairs of an n-gram and the position of its language in ``languages``."""
        most = int(np.bincount(owners).max()) if len(owners) else 1
        n_slots = min(1 << max(10, int(2 * HASHES * most).bit_length()), 1 << 21)
        slots = np.zeros((n_slots, (len(languages) + 63) // 64), np.uint64)
        bits = np.uint64(1) << (owners % 64).astype(np.uint64)
        for place in cls.places(grams, n_slots):
            np.bitwise_or.at(slots, (place, owners // 64), bits)
        return cls(languages, slots)

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram the bits of all languages that have it."""
        first, *rest = self.places(grams, len(self.slots))
        found = self.slots[first]
        for place in rest:
            found = found & self.slots[place]
        return found

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text (row) and language, the share of the text's n-grams that the language has.

        Texts without letters have 0 throughout.
        """
        words, starts = tokens.word_lists(texts, _only_letters)
        out = np.zeros((len(texts), len(self.languages)))
        codes, distinct = tokens.coded(words)
        if not len(codes):
            return out
        grams, begins = _grams(distinct)
        masks = self.masks(grams)
        full = np.flatnonzero(np.diff(starts))
        sizes = np.diff(np.append(begins, len(grams)))
        total = np.add.reduceat(sizes[codes], starts[full])
        for i, false_share in enumerate(self.false_share):
            hits = (masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(np.int64)
            share = np.add.reduceat(np.add.reduceat(hits, begins)[codes], starts[full]) / total
            out[full, i] = np.clip((share - false_share) / max(1 - false_share, 1e-9), 0, 1)
        return out


def fit(docs: DataFrame) -> LanguageFilters:
    """Learn the languages of all texts in ``docs`` (``lang``, ``text``); rows without either are left out.

    Languages come in descending order of their training text, which decides ties.
    """
    counted = staged(count_grams(docs), "gram-counts")
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    found = sizes.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"column lang has more than {MAX_LANGUAGES} values")
    languages = [r["lang"] for r in found]
    best = F.max("share").over(Window.partitionBy("gram"))
    chosen = counted.join(F.broadcast(sizes), "lang").withColumn("share", F.col("n") / F.col("total")).where(
        F.col("share") >= MIN_SHARE).withColumn("best", best).where(
        F.col("share") >= MIN_RATIO * F.col("best")).select("lang", "gram").toArrow()  # bounded by MIN_SHARE
    owners = pc.index_in(chosen["lang"], pa.array(languages, pa.string())).to_numpy().astype(np.int64)
    return LanguageFilters.build(languages, chosen["gram"].to_numpy().astype(np.uint64), owners)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the share of n-grams that the language has) for every row.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if no language was learned. A text whose n-grams no
    language has gets the language with most training text, with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*filters.languages, UNKNOWN], object)
        for batch in tokens.slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            shares = np.column_stack([filters.shares(texts), np.full(len(texts), -1.0)])
            best = shares.argmax(axis=1)
            best[~pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)] = len(names) - 1
            score = np.maximum(shares[np.arange(len(texts)), best], 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")
