"""Words and shingles of whole Arrow text batches as NumPy arrays, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part has about ``SLICE_BYTES`` of text, or one row that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        edges = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *edges], [*edges, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def word_lists(texts: pa.Array, fold: Callable | None = pc.ascii_lower) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in one array, and where each text's words begin (one more entry than texts).

    Words are runs of characters other than ASCII white space. ``fold`` is
    applied to the texts first: it lower-cases A-Z, or is another Arrow function
    or None. Null texts have no words.
    """
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(fold(texts) if fold else texts)
    flat, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    if pc.min(pc.binary_length(flat)).as_py() == 0:  # an empty text is split into one empty word
        full = pc.greater(pc.binary_length(flat), 0)
        before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
        flat, starts = flat.filter(full), before[starts]
    return flat, starts


def coded(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's position in the array of distinct words, and that array."""
    made = words.dictionary_encode()
    return made.indices.to_numpy(zero_copy_only=False), made.dictionary


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijective mix of unsigned 64-bit values, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letters(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all (non-empty) words in one array, and where each word begins."""
    offsets = np.frombuffer(distinct.buffers()[1], np.int32)[distinct.offset:distinct.offset + len(distinct) + 1]
    data = np.frombuffer(distinct.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, (offsets[:-1] - offsets[0]).astype(np.int64)


def hashed_letters(signs: np.ndarray, starts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """64-bit hash of each word from its signs and their places in it."""
    mixed = scrambled((signs.astype(np.uint64) | places.astype(np.uint64) << np.uint64(8)) + np.uint64(1))
    return scrambled(np.add.reduceat(mixed, starts))


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hash of every word, computed once for each distinct one."""
    codes, distinct = coded(words)
    if not len(codes):
        return np.zeros(0, np.uint64)
    return distinct_hashes(distinct)[codes]


def distinct_hashes(distinct: pa.Array) -> np.ndarray:
    data, starts = letters(distinct)
    return hashed_letters(data, starts, np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))))


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin.

    A text of fewer words is one run; a text without words has none.
    """
    lengths = np.diff(starts)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(starts[:-1] - first[:-1], counts)
    room = np.repeat(starts[1:], counts) - at
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        part = hashes[np.minimum(at + k, len(hashes) - 1)] if len(at) else out
        out = (out + np.where(room > k, part, np.uint64(0))) * np.uint64(0x9E3779B97F4A7C15)
    return scrambled(out), first
