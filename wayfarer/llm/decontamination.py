"""Finding benchmark items in documents by size-partitioned MinHash containment search.

An item is short and a document long, so their MinHashes rarely agree even if
the document holds the whole item. Items are therefore partitioned by size, and
for each size class a document is cut into overlapping windows of twice that
size: one of them holds the item, and item and window are alike. Windows and
items that agree in any MinHash are candidates; the share of the item's
shingles that the document has decides.

The items travel to the documents in blocks of bounded size, so documents are
never shuffled, and more items only mean more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm import tokens
from wayfarer.llm.columns import row_key

SHINGLE_WORDS = 5
# At containment 0.8 and a window at most four times the item, an item is missed with odds below 1e-6.
HASHES = 64
ITEMS_IN_BLOCK = 20_000
EMPTY = np.uint64(2**64 - 1)


def _seeds() -> np.ndarray:
    return tokens.scrambled(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


class ItemBlock:
    """MinHashes and shingles of a block of items, by size class, for lookup inside a task."""

    def __init__(self, ids: list, texts: list[str]):
        words, starts = tokens.word_lists(pa.array(texts, pa.string()), fold=pc.utf8_lower)
        found, first = tokens.shingles(tokens.word_hashes(words), starts, SHINGLE_WORDS)
        self.ids, self.shingles = [], []
        for i, item in enumerate(ids):
            own = np.unique(found[first[i]:first[i + 1]])
            if len(own):
                self.ids.append(item)
                self.shingles.append(own)
        self.classes: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
        seeds = _seeds()
        sizes = np.array([len(s) for s in self.shingles], np.int64)
        levels = np.ceil(np.log2(np.maximum(sizes, 8))).astype(int)
        for level in np.unique(levels):
            members = np.flatnonzero(levels == level)
            least = np.array([(self.shingles[i][:, None] * seeds).min(axis=0) for i in members])
            order = np.argsort(least, axis=0)
            self.classes[int(level)] = (
                [np.ascontiguousarray(least[order[:, k], k]) for k in range(HASHES)],
                [members[order[:, k]] for k in range(HASHES)])

    def search(self, shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (text, item) in which a window of the text and the item agree in a MinHash."""
        pairs = [np.zeros((0, 2), np.int64)]
        lengths = np.diff(first)
        if not self.classes or not lengths.any():
            return pairs[0][:, 0], pairs[0][:, 1]

        def steps(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """The text and the number in it of every step of a size, and where each text's steps begin."""
            count = -(-lengths // size)
            before = np.concatenate([[0], np.cumsum(count)])
            text = np.repeat(np.arange(len(lengths)), count)
            return text, np.arange(before[-1]) - before[text], before

        finest = min(self.classes)
        fine_text, fine_at, fine_before = steps(1 << finest)
        fine = first[fine_text] + (fine_at << finest)
        levels = []
        for level in self.classes:
            text, at, _ = steps(1 << level)
            levels.append((level, text, fine_before[text] + (at << (level - finest)), np.append(text[1:] != text[:-1], True)))
        for k, seed in enumerate(_seeds()):
            low_fine = np.minimum.reduceat(shingles * seed, fine)
            for level, text, edges, last in levels:
                # A window is a step of the class's size and the next one.
                low = np.minimum.reduceat(low_fine, edges)
                window = np.where(last, low, np.minimum(low, np.append(low[1:], EMPTY)))
                values, members = self.classes[level][0][k], self.classes[level][1][k]
                left = np.searchsorted(values, window, "left")
                hit = np.flatnonzero(values[np.minimum(left, len(values) - 1)] == window)
                if not len(hit):
                    continue
                count = np.searchsorted(values, window[hit], "right") - left[hit]
                at = np.repeat(left[hit] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
                pairs.append(np.unique(np.stack([np.repeat(text[hit], count), members[at]], axis=1), axis=0))
        found = np.unique(np.concatenate(pairs), axis=0)
        return found[:, 0], found[:, 1]


def _blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """The items in blocks of at most ``ITEMS_IN_BLOCK``, one in memory at a time."""
    ids, texts = [], []
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"] or "")
        if len(ids) == ITEMS_IN_BLOCK:
            yield ItemBlock(ids, texts)
            ids, texts = [], []
    if ids:
        yield ItemBlock(ids, texts)


def find_items(docs: DataFrame, items: DataFrame, min_containment: float = 0.8) -> DataFrame:
    """``doc_id``, ``doc_key``, ``item_id`` and ``containment`` of every item that a document has.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` (a whole
    number) and ``text``. Containment is the share of the item's distinct
    five-word shingles (in lower case) that occur anywhere in the document. A
    text of fewer than five words is one shingle. Texts without words match nothing.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key("doc_id", "text").alias("doc_key"), "text")
    schema = "doc_id long, doc_key long, item_id long, containment double"

    def searched(block: ItemBlock) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = shared.value
            for batch in tokens.slices(batches):
                words, starts = tokens.word_lists(batch.column("text"), fold=pc.utf8_lower)
                shingles, first = tokens.shingles(tokens.word_hashes(words), starts, SHINGLE_WORDS)
                text, item, share = *held.search(shingles, first), []
                for t, i in zip(text, item):
                    own = held.shingles[i]
                    share.append(np.isin(own, shingles[first[t]:first[t + 1]]).mean())
                share = np.array(share, np.float64)
                sure = share >= min_containment
                at = pa.array(text[sure], pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pc.take(batch.column("doc_id"), at), pc.take(batch.column("doc_key"), at),
                    pa.array([held.ids[i] for i in item[sure]], pa.int64()), pa.array(share[sure]),
                ], ["doc_id", "doc_key", "item_id", "containment"])

        return rows.mapInArrow(run, schema)

    parts = [searched(block) for block in _blocks(items)]
    return reduce(DataFrame.union, parts, docs.sparkSession.createDataFrame([], schema))


def without_items(docs: DataFrame, items: DataFrame, min_containment: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that have none of the items, with all columns."""
    found = find_items(docs, items, min_containment).select(F.col("doc_key").alias("_key")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("_row"), row_key("doc_id", "text").alias("_key"))
    return rows.join(found, "_key", "left_anti").select("_row.*")
