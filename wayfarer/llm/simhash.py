"""Near-duplicate documents by SimHash and ball hashing that meets in the middle.

Two fingerprints that differ in at most ``2 * r`` bits have a value between them
that differs from each in at most ``r``. So every distinct fingerprint emits all
values within ``r`` bits of its own, and fingerprints that share a value are
linked: they can't be further apart than ``2 * r``.

A fingerprint has 2,081 such values for 4 bits. Instead of shuffling them, each
fingerprint goes once to every bucket (the leading bits of a value) that any of
its values falls in, and the bucket's task lists the values there. In a bucket,
fingerprints sharing a value are linked to the least of them, never all to all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.columns import row_key, staged
from wayfarer.llm.components import components

LAST = 2**63 - 1
# Fingerprints of its own in a bucket, and values that a task sorts at once.
BUCKET_SIZE, SORTED_VALUES = 512, 1 << 22
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A bit is 1 if more than half of the shingle hashes (XXH64, seed 42) have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(words_per_shingle, len(words))
    stops = ends[k - 1:].tolist()
    starts = [0, *(ends[: len(stops) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], np.uint64)
    # Eight counters of one byte share a 64-bit lane; 255 hashes fit before a byte overflows.
    counts = np.zeros(64, np.int64)
    edges = np.arange(0, len(hashes), 255)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, edges)
        counts[bit::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id``, ``doc_key`` (of id and text) and ``fingerprint`` (its 64 bits as a long) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("doc_key"), pa.array(bits.view(np.int64))],
                ["doc_id", "doc_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key("doc_id", "text").alias("doc_key"), "text")
    return rows.mapInArrow(run, "doc_id long, doc_key long, fingerprint long")


@lru_cache
def _masks(bits: int, flips: int) -> np.ndarray:
    """All values of ``bits`` bits with at most ``flips`` ones, fewest first."""
    return np.array([sum(1 << i for i in c) for n in range(flips + 1) for c in combinations(range(bits), n)], np.uint64)


def _stars(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1, the least node reachable over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _groups_in_bucket(prints: np.ndarray, bucket: int, bucket_bits: int, radius: int) -> np.ndarray:
    """For each fingerprint, the position of the least one it is connected to by values in this bucket.

    The values are made and sorted part by part (by their low-order mix), so
    memory stays bounded however many fingerprints are alike.
    """
    low_bits = 64 - bucket_bits
    flipped = np.bitwise_count((prints >> np.uint64(low_bits)) ^ np.uint64(bucket))
    low = prints & np.uint64((1 << low_bits) - 1)
    owned = [(np.flatnonzero(flipped == spent), _masks(low_bits, radius - spent)) for spent in range(radius + 1)]
    parts = 1 + sum(len(own) * len(masks) for own, masks in owned) // SORTED_VALUES
    links = [np.zeros((2, 0), np.int64)]
    for part in range(parts):
        values, owners = [], []
        for own, masks in owned:
            for some in np.array_split(own, 1 + len(own) * len(masks) // SORTED_VALUES):
                value, owner = (low[some][:, None] ^ masks[None, :]).ravel(), np.repeat(some, len(masks))
                if parts > 1:
                    mine = (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts) == part
                    value, owner = value[mine], owner[mine]
                values.append(value)
                owners.append(owner)
        value, owner = np.concatenate(values), np.concatenate(owners)
        if not len(value):
            continue
        order = np.argsort(value)
        value, owner = value[order], owner[order]
        starts = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
        least = np.repeat(np.minimum.reduceat(owner, starts), np.diff([*starts, len(value)]))
        # All that share a value are at most twice the radius apart; verified for those linked here.
        near = (owner != least) & (np.bitwise_count(prints[owner] ^ prints[least]) <= 2 * radius)
        pairs = np.unique(owner[near] * len(prints) + least[near])
        links.append(np.stack([pairs // len(prints), pairs % len(prints)]))
    a, b = np.concatenate(links, axis=1)
    return _stars(len(prints), a, b)


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values that connect all within ``max_bits`` bits.

    ``max_bits`` is even. Any two fingerprints at most that far apart are in
    one component of the links, and no others are connected. A bucket gives a
    fingerprint one link at most. The number of buckets follows the input.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that both fingerprints reach the value between them")
    radius = max_bits // 2
    bucket_bits = max(4, math.ceil(math.log2(max(1, prints.count()) / BUCKET_SIZE)))
    high = F.shiftrightunsigned("fingerprint", 64 - bucket_bits)
    dealt = prints.select("fingerprint", F.explode(F.transform(
        F.array(*[F.lit(int(m)).cast("long") for m in _masks(bucket_bits, radius)]),
        lambda m: high.bitwiseXOR(m))).alias("bucket"))

    def run(key, frame: pd.DataFrame) -> pd.DataFrame:
        values = frame["fingerprint"].to_numpy().view(np.uint64)
        root = _groups_in_bucket(values, int(key[0]), bucket_bits, radius)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": values[moved].view(np.int64), "b": values[root[moved]].view(np.int64)})

    return dealt.groupBy("bucket").applyInPandas(run, "a long, b long")


def _grouped(docs: DataFrame, words_per_shingle: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``doc_key``, ``fingerprint`` and ``root`` (one fingerprint of its component) for every row."""
    prints = staged(fingerprints(docs, words_per_shingle), "fingerprints")
    roots = components(link_fingerprints(prints.select("fingerprint").distinct(), max_bits))
    return prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "doc_id", "doc_key", "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs`` (needs ``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the least id reachable over links. Texts without
    words have fingerprint 0 and are linked like others. Null ids are passed
    over when the least is taken; a component with no other has a null.
    """
    grouped = _grouped(docs, words_per_shingle, max_bits)
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "root").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that have the least id of their group of near-duplicates, with all columns.

    A group without any id keeps one row too. Of equal rows, one stays.
    """
    grouped = _grouped(docs, words_per_shingle, max_bits)
    stay = grouped.groupBy("root").agg(F.min(F.struct(
        F.coalesce("doc_id", F.lit(LAST)).alias("id"), "doc_key")).alias("first")).select(F.col("first.doc_key").alias("_key"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), row_key("doc_id", "text").alias("_key"))
    return rows.join(stay, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")
