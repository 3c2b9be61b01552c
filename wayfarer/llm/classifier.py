"""Quality classifier: random-indexing word vectors pooled per document, scored by a small network.

Every word has a fixed sparse random index vector. A word's vector is the sum
of the index vectors of its neighbours over the whole corpus, so words used
alike get vectors alike. Besides itself, each word stands for its spelling (the
pattern of letters, capitals, digits and signs) and for being a repeat of the
word before it, which is what unseen words are judged by. A document is the
mean of its vectors; a two-layer network turns it into a probability, which is
calibrated by a temperature on labelled documents kept out of the training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm import tokens

# Vectors that words and spellings get by hash; both bound the model, not the corpus.
WORD_ROWS, SPELLING_ROWS, DIMENSIONS, NONZERO = 2**18, 4096, 32, 2
REPEAT = WORD_ROWS + SPELLING_ROWS
MAX_LABELLED = 20_000


# Signs of a spelling by byte: a for small letters and all beyond ASCII, A for capitals, 0 for digits, else the byte.
SIGNS = np.arange(256, dtype=np.uint64)
SIGNS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
SIGNS[ord("A"):ord("Z") + 1] = ord("A")
SIGNS[ord("0"):ord("9") + 1] = ord("0")


def _spellings(distinct: pa.Array) -> np.ndarray:
    """A row number from ``WORD_ROWS`` up to ``REPEAT`` for the spelling of each distinct word.

    A spelling is the word's signs, with up to two capitals in a row and one of any other sign.
    """
    data, starts = tokens.letters(distinct)
    signs = SIGNS[data]
    begins = np.zeros(len(signs), bool)
    begins[starts] = True
    same = np.concatenate([[False], signs[1:] == signs[:-1]]) & ~begins
    kept = ~same | (same & (signs == ord("A")) & ~np.concatenate([[False], same[:-1]]))
    place = np.cumsum(kept)
    place -= np.repeat(place[starts], np.diff(np.append(starts, len(signs))))
    first = np.flatnonzero(kept)
    own = np.searchsorted(first, starts)
    return (tokens.hashed_letters(signs[first], own, place[first]) % np.uint64(SPELLING_ROWS)).astype(np.int64) + WORD_ROWS


def _units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vector rows of words and of their spellings (or the repeat mark), and where each text starts."""
    words, starts = tokens.word_lists(texts, fold=None)
    codes, distinct = tokens.coded(words)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), starts
    word = (tokens.distinct_hashes(distinct) % np.uint64(WORD_ROWS)).astype(np.int64)[codes]
    spelling = _spellings(distinct)[codes]
    again = np.concatenate([[False], codes[1:] == codes[:-1]])
    again[starts[:-1][starts[:-1] < len(codes)]] = False
    return word, np.where(again, REPEAT, spelling), starts


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For every row, the ``NONZERO`` dimensions of its index vector and their signs."""
    seeds = tokens.scrambled(np.arange(1, (REPEAT + 1) * NONZERO + 1, dtype=np.uint64)).reshape(REPEAT + 1, NONZERO)
    return (seeds % np.uint64(DIMENSIONS)).astype(np.int64), np.where(seeds >> np.uint64(63), 1.0, -1.0)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all rows, summed over the neighbours of every word of ``docs`` and scaled to length 1.

    Words sum the index vectors of the words beside them, spellings those of the spellings.
    Each task sums its own rows; the sums have a fixed size, whatever the corpus.
    """
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims, signs = _index_vectors()
        total = np.zeros((REPEAT + 1) * DIMENSIONS)
        for batch in tokens.slices(batches):
            word, spelling, starts = _units(batch.column("text"))
            if len(word) < 2:
                continue
            same = np.ones(len(word) - 1, bool)
            inner = starts[1:-1]
            same[inner[(inner > 0) & (inner < len(word))] - 1] = False
            left, right = np.flatnonzero(same), np.flatnonzero(same) + 1
            for rows in (word, spelling):
                for a, b in ((left, right), (right, left)):
                    for k in range(NONZERO):
                        np.add.at(total, rows[a] * DIMENSIONS + dims[rows[b], k], signs[rows[b], k])
        full = total.reshape(-1, DIMENSIONS)
        used = np.flatnonzero(full.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *[pa.array(full[used, i].astype(np.float32)) for i in range(DIMENSIONS)]], ["row", *names])

    # One table of sums per core, however many files there are.
    parts = docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        run, "row long, " + ", ".join(f"{n} float" for n in names))
    vectors = np.zeros((REPEAT + 1, DIMENSIONS))
    found = parts.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow()  # at most REPEAT + 1 rows
    for i, n in enumerate(names):
        vectors[found["row"].to_numpy(), i] = found[n].to_numpy()
    dims, signs = _index_vectors()
    for k in range(NONZERO):  # a row's own index vector keeps rare rows apart
        vectors[np.arange(REPEAT + 1), dims[:, k]] += signs[:, k]
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean vector of its words, the mean vector of its spellings, and its log length."""
    word, spelling, starts = _units(texts)
    lengths = np.diff(starts)
    out = np.zeros((len(lengths), 2 * DIMENSIONS + 1), np.float32)
    full = np.flatnonzero(lengths)
    if len(full):
        for part, rows in enumerate((word, spelling)):
            out[full, part * DIMENSIONS:(part + 1) * DIMENSIONS] = np.add.reduceat(
                vectors[rows], starts[full], axis=0) / lengths[full, None]
    out[:, -1] = np.log1p(lengths) / 10
    return out


@dataclass
class Network:
    """Two layers with standardised inputs and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 120, seed: int = 11) -> Network:
    """Fit the network with Adam on four fifths of the rows, and its temperature on the rest.

    Without rows, or with one kind of label only, the network is constant at
    the smoothed share of label 1.
    """
    width = x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    constant = Network(np.zeros(width), np.ones(width), np.zeros((width, hidden)), np.zeros(hidden),
                       np.zeros(hidden), float(np.log(share / (1 - share))))
    if len(set(y.tolist())) < 2 or len(y) < 20:
        return constant
    random = np.random.default_rng(seed)
    order = random.permutation(len(y))
    held, rest = order[: len(y) // 5], order[len(y) // 5:]
    mean, scale = x[rest].mean(axis=0), x[rest].std(axis=0) + 1e-3
    state = [random.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden),
             random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in state]
    step = 0
    for _ in range(epochs):
        for part in np.array_split(random.permutation(rest), max(1, len(rest) // 128)):
            inputs = (x[part] - mean) / scale
            inner = np.tanh(inputs @ state[0] + state[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ state[2] + state[3], -50, 50))) - y[part]) / len(part)
            back = np.outer(error, state[2]) * (1 - inner ** 2)
            slopes = [inputs.T @ back + 1e-4 * state[0], back.sum(axis=0), inner.T @ error + 1e-4 * state[2], error.sum(keepdims=True)]
            step += 1
            for i, (p, g, (m, v)) in enumerate(zip(state, slopes, moments)):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                state[i] = p - 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net = Network(mean, scale, state[0], state[1], state[2], float(state[3][0]))
    logits = net.logits(x[held])
    loss = lambda t: np.logaddexp(0, np.where(y[held] == 1, -logits, logits) / t).mean()
    net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return net


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[np.ndarray, Network]:
    """Word vectors of all of ``docs`` and a network for ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The network learns from at most ``max_labelled`` labelled documents, drawn
    by a hash of the id. Ids with null or disagreeing labels are left out.
    """
    vectors = word_vectors(docs)
    agreed = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("_high")).where(
        "quality = _high").drop("_high").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            x = pooled(batch.column("text"), vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.array(list(x), pa.list_(pa.float32()))], ["quality", "x"])

    rows = docs.select("doc_id", "text").join(agreed, "doc_id").select(
        F.col("quality").cast("int").alias("quality"), "text").mapInArrow(run, "quality int, x array<float>").collect()
    # Sorted, so that the fit doesn't depend on the order in which tasks end.
    rows = sorted((r["x"], r["quality"]) for r in rows)
    x = np.array([r[0] for r in rows], np.float64).reshape(-1, 2 * DIMENSIONS + 1)
    return vectors, train(x, np.array([r[1] for r in rows], np.float64))


def score(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row of ``docs``, whatever its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(network.probability(pooled(batch.column("text"), vectors)), pa.float64())],
                ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
