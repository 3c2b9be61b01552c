"""Fill-in-the-middle: move a random middle part of a text to its end, between marks.

A model trained on such texts learns to write what stands between a given
beginning and a given end. A text is cut at two places, drawn from a checksum
of its id, into prefix, middle and suffix, and put together in one of three forms:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it is

Cuts fall between words (runs of ASCII letters) or other single characters, so
they are found in the UTF-8 bytes, but they are reported in characters. A sparse
index of the characters of more than one byte converts between the two: ASCII
spans need no entries, only arithmetic.

Defined results: null and empty texts, and texts that contain a mark, stay
plain (null becomes empty); rows without an id share one draw; repeated rows give
the same result each time; columns named like a result are replaced by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wayfarer.llm import tokens

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULTS = StructType([
    StructField("text", StringType()), StructField("n_units", LongType()), StructField("form", StringType()),
    StructField("prefix_chars", LongType()), StructField("middle_chars", LongType())])


class MultibyteIndex:
    """Where UTF-8 data has characters of more than one byte, and how many bytes too many they have.

    Positions in bytes and in characters differ by the excess bytes before them.
    """

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        first = data[self.at]
        extra = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])
        self.char_at = self.at - self.excess[:-1]

    def chars(self, place: np.ndarray) -> np.ndarray:
        """Positions in characters of positions in bytes."""
        return place - self.excess[np.searchsorted(self.at, place)]

    def bytes(self, place: np.ndarray) -> np.ndarray:
        """Positions in bytes of positions in characters."""
        return place + self.excess[np.searchsorted(self.char_at, place)]


def _utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins (one more entry than texts)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _word_units(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Byte positions at which a run of ASCII letters or another character begins."""
    small = data | 0x20
    letter = (small >= ord("a")) & (small <= ord("z"))
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[edges[:-1][np.diff(edges) > 0]] = True
    return np.flatnonzero(begins)


def cuts(texts: pa.Array, draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and its two cuts in bytes and in characters.

    ``draws`` has two numbers for each text; a text of n units has n + 1 places
    to cut, and each draw takes one of them. The cuts come in ascending order,
    with positions counted from the text's start.
    """
    data, edges = _utf8(texts)
    index = MultibyteIndex(data)
    chars = index.chars(edges)
    if unit == "word":
        begins = np.append(_word_units(data, edges), len(data))
        first = np.searchsorted(begins[:-1], edges)
    else:
        first = chars
    n = np.diff(first)
    place = first[:-1, None] + np.sort(draws % (n + 1)[:, None], axis=1)
    found = begins[place] if unit == "word" else index.bytes(place)
    return n, found - edges[:-1, None], index.chars(found) - chars[:-1, None]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   unit: str = "word") -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with each text rearranged, and how it was cut.

    ``plain_percent`` of the texts stay plain; of the others
    ``suffix_first_percent`` take the form ``spm``. ``unit`` is ``word`` or
    ``char``. Adds ``n_units``, ``form``, and the ``prefix_chars`` and
    ``middle_chars`` of texts that were cut. The same seed cuts the same way.
    """
    if unit not in ("word", "char"):
        raise ValueError(f"unit is word or char, not {unit}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    others = [f for f in docs.schema if f.name.lower() not in {r.name for r in RESULTS}]
    schema = StructType([*others, *RESULTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            draws = batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(-1, 4)
            n, at, at_char = cuts(texts, draws[:, :2], unit)
            plain = (draws[:, 2] % 100 >= 100 - plain_percent) | (n == 0)
            for mark in (PREFIX, SUFFIX, MIDDLE):
                plain |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
            form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first_percent, "spm", "psm"))
            out = []
            for text, (a, b), f in zip(texts.cast(pa.binary()).to_pylist(), at.tolist(), form.tolist()):
                if f == "psm":
                    text = b"".join([b"<P>", text[:a], b"<S>", text[b:], b"<M>", text[a:b]])
                elif f == "spm":
                    text = b"".join([b"<S>", text[b:], b"<P>", text[:a], b"<M>", text[a:b]])
                out.append(text)
            results = [pa.array(out, pa.binary()).cast(pa.string()), pa.array(n), pa.array(form.tolist(), pa.string()),
                       pa.array(at_char[:, 0], mask=plain), pa.array(at_char[:, 1] - at_char[:, 0], mask=plain)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], *results], schema.names)

    # Columns travel by position, so that names may hold dots.
    return docs.select(*[F.col(f"`{f.name}`").alias(f"_{i}") for i, f in enumerate(others)], "text", drawn.alias("_draws")).mapInArrow(
        run, schema)


def restored(text: Column, form: Column) -> Column:
    """The text as it was before :func:`fill_in_middle`."""
    parts = F.split(text, "<[PSM]>")
    order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", text).otherwise(order)
