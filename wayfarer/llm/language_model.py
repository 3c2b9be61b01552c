"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation.

Word counts come from every training document. Every word with at least
``LEAST_COUNT`` of them has vectors of its own, so the vocabulary grows with the
corpus. The network predicts in two steps from the words before: first a class
(one of the most frequent words, a group of less frequent ones, all rare words,
or the end of the text), then the word within its group. Among the rare words a
word's share follows its count, with room for one unseen word, so the
probabilities of all words sum to one after any context.

Each task trains the network on every position of its own documents from the
same start, and the results are averaged, each vector by how often it was
learned from. Tasks have some millions of tokens each, however the documents are stored. Scoring multiplies whole batches of contexts with all classes, then
with the words of the groups in question, and normalises exactly.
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
from wayfarer.llm.columns import staged

# Most frequent words, each a class of its own; size of the vectors; words of context.
CLASSES, WIDTH, CONTEXT = 254, 16, 5
# Words seen this often have vectors of their own.
LEAST_COUNT = 50
# Words whose counts travel to every task, or more if more have vectors; counts of the others are joined.
COMMON_WORDS = 200_000
# Positions of a step; noise classes for all of them together, and noise words for each group.
BATCH, NOISE, GROUP_NOISE = 1024, 64, 8
# Tokens that a network trained on its own has at least, unless the corpus is smaller: in all, and for each
# word with vectors. A word's vectors take about 230 bytes to send, so that is half the size of the text at most.
PART_TOKENS, WORD_TOKENS = 4_000_000, 100


@dataclass
class Counts:
    """What the corpus says about single words: the most frequent ones in order, and totals."""

    words: pa.Array
    counts: np.ndarray
    end: int
    total: int
    distinct: int

    @property
    def n_classes(self) -> int:
        """What the network tells apart: words with vectors, other words, end of text."""
        return max(min(CLASSES, len(self.words)), int((self.counts >= LEAST_COUNT).sum())) + 2

    @property
    def other(self) -> int:
        return self.n_classes - 2

    def class_counts(self) -> np.ndarray:
        """Training tokens of each class."""
        own = self.counts[: self.other].astype(np.float64)
        return np.array([*own, self.total - self.end - own.sum(), self.end])

    def other_room(self) -> int:
        """Count of the other words, each one and the unseen one counted once more."""
        return int(self.class_counts()[self.other]) + self.distinct - bool(self.end) - self.other + 1


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts of ``docs``, A-Z lower-cased."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            found = tokens.word_lists(batch.column("text"))[0].value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def summarise(counts: DataFrame, n_docs: int) -> Counts:
    """The frequent words, as many whole frequency levels as fit in ``COMMON_WORDS`` or have vectors, and totals."""
    level = F.floor(F.log2("n") * 16).cast("int")
    least, room = int(np.log2(LEAST_COUNT) * 16), COMMON_WORDS
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect(), reverse=True):
        room -= r["n"]
        if room < 0:
            break
        least = min(least, r["level"])
    common = counts.where(level >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return Counts(common["word"].combine_chunks().cast(pa.string()), common["n"].to_numpy(), n_docs,
                  total + n_docs, distinct + bool(n_docs))


def _encoded(texts: pa.Array, counts: Counts) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Classes of all tokens with ends, where texts start in them, places of words among the common ones, words, starts."""
    words, starts = tokens.word_lists(texts)
    codes, distinct = tokens.coded(words)
    known = pc.fill_null(pc.index_in(distinct, value_set=counts.words), -1).to_numpy(zero_copy_only=False)
    place = known[codes] if len(codes) else np.zeros(0, np.int64)
    classes = np.where((place >= 0) & (place < counts.other), place, counts.other)
    return np.insert(classes, starts[1:], counts.other + 1), starts + np.arange(len(starts)), place, words, starts


def _contexts(classes: np.ndarray, starts: np.ndarray, start_class: int) -> np.ndarray:
    """For each of the ``CONTEXT`` tokens before a position its class (a row each); ``start_class`` before the text."""
    place = np.arange(len(classes), dtype=np.int32) - np.repeat(starts[:-1], np.diff(starts)).astype(np.int32)
    out = np.full((CONTEXT, len(classes)), start_class, np.int32)
    for back in range(1, CONTEXT + 1):
        np.copyto(out[back - 1, back:], classes[:-back].astype(np.int32), where=place[back:] >= back)
    return out


class Network:
    """Scores of classes and of words in groups: a weighted sum of context vectors times their vectors, plus a bias."""

    def __init__(self, counts: Counts, seed: int = 5):
        n, random = counts.n_classes, np.random.default_rng(seed)
        share = (counts.class_counts() + 1) / (counts.class_counts() + 1).sum()
        # Words beyond the most frequent ones form groups of about equal size, by frequency.
        self.head, self.n_words = min(CLASSES, n - 2), max(0, n - 2 - CLASSES)
        self.size = max(1, int(np.ceil(self.n_words ** 0.5)))
        self.noise = np.bincount(self.classes_of(np.arange(n)), share)
        self.drawing = np.cumsum(self.noise)
        words = share[self.head:self.head + self.n_words]
        within = words / self.noise[self.classes_of(np.arange(self.n_words) + self.head)]
        self.parts = [
            random.normal(0, 0.1, (n + 1, WIDTH)).astype(np.float32),  # context vectors, the last for text starts
            np.ones((CONTEXT, WIDTH), np.float32) / CONTEXT ** 0.5,
            # Vectors of classes and of words in groups, with the bias as last column.
            np.hstack([np.zeros((len(self.noise), WIDTH)), np.log(self.noise)[:, None]]).astype(np.float32),
            np.hstack([np.zeros((self.n_words, WIDTH)), np.log(within)[:, None]]).astype(np.float32)]

    def classes_of(self, targets: np.ndarray) -> np.ndarray:
        """The class of each word: its own, its group, other words or the end."""
        groups = -(-self.n_words // self.size)
        return np.where(targets < self.head, targets, np.where(
            targets < self.head + self.n_words, self.head + (targets - self.head) // self.size, targets - self.n_words + groups))

    def hidden(self, contexts: np.ndarray) -> np.ndarray:
        """Weighted sum of the context vectors, and a one for the bias."""
        out = np.ones((contexts.shape[1], WIDTH + 1), np.float32)
        for i in range(0, len(out), BATCH):
            out[i:i + BATCH, :-1] = sum(
                np.take(self.parts[0], row[i:i + BATCH], axis=0) * weight for weight, row in zip(self.parts[1], contexts))
        return out

    def learn(self, tokens: np.ndarray, place: np.ndarray, random: np.random.Generator, sums: list, seen: list, slots: list, rate: float = 0.1) -> None:
        """One step: tell the true next classes and words from ones drawn at random (Adagrad).

        ``tokens`` are the classes of successive tokens, and ``place`` says where in
        its text each one stands. The first ``CONTEXT`` of them are only context.
        Noise classes are drawn by frequency for the whole step, noise words
        evenly from each group that has a true word in it. ``slots`` has room for
        a number per vector (see :func:`_summed`).
        """
        vectors, weights, classes, words = self.parts
        targets, n = tokens[CONTEXT:], len(tokens) - CONTEXT
        # Context vectors lie side by side here, so that sums run along the tokens.
        met, start = np.ascontiguousarray(np.take(vectors, tokens, axis=0).T), vectors[-1][:, None]
        spans = [slice(CONTEXT - back, CONTEXT - back + n) for back in range(1, CONTEXT + 1)]
        # The start of the text stands for tokens before a target that don't belong to its text.
        outside = [np.flatnonzero(place[CONTEXT:] < back) for back in range(1, CONTEXT + 1)]
        before = [_replaced(met[:, span], out, start) for out, span in zip(outside, spans)]
        hidden = np.ones((n, WIDTH + 1), np.float32)
        hidden[:, :-1] = sum(part * weight[:, None] for part, weight in zip(before, weights)).T

        own = self.classes_of(targets)
        drawn = np.searchsorted(self.drawing, random.random(NOISE) * self.drawing[-1], side="right")
        odds = np.log(NOISE * self.noise).astype(np.float32)
        held = np.take(classes, own, axis=0)
        true = _squashed(np.einsum("nd,nd->n", hidden, held) - odds[own]) - 1
        false = _squashed(hidden @ classes[drawn].T - odds[drawn])
        back = true[:, None] * held + false @ classes[drawn]
        steps = [(2, np.concatenate([own, drawn]), np.concatenate([true[:, None] * hidden, false.T @ hidden]), None)]

        grouped = np.flatnonzero((targets >= self.head) & (targets < self.head + self.n_words))
        if len(grouped):
            grouped = grouped[np.argsort(targets[grouped])]
            word, inner = targets[grouped] - self.head, np.take(hidden, grouped, axis=0)
            groups, edges, sizes = np.unique(word // self.size, return_index=True, return_counts=True)
            room = np.minimum(self.size, self.n_words - groups * self.size)
            tried = (groups * self.size)[:, None] + (random.random((len(groups), GROUP_NOISE)) * room[:, None]).astype(np.int64)
            at = np.repeat(np.arange(len(groups)), sizes)
            found, held = np.take(np.take(words, tried, axis=0), at, axis=0), np.take(words, word, axis=0)
            odds = np.repeat(np.log(GROUP_NOISE / room).astype(np.float32), sizes)
            true = _squashed(np.einsum("nd,nd->n", inner, held) - odds) - 1
            false = _squashed(np.matmul(found, inner[:, :, None])[:, :, 0] - odds[:, None])
            back[grouped] += true[:, None] * held + np.matmul(false[:, None, :], found)[:, 0]
            noise = np.add.reduceat((false[:, :, None] * inner[:, None, :]).reshape(len(word), -1), edges, axis=0)
            steps.append((3, np.concatenate([word, tried.ravel()]), np.concatenate([true[:, None] * inner, noise.reshape(-1, WIDTH + 1)]), None))

        back = np.ascontiguousarray(back[:, :-1].T)
        slopes, uses = np.zeros((WIDTH, len(tokens) + 1), np.float32), np.zeros(len(tokens) + 1, np.int64)
        for out, span, weight in zip(outside, spans, weights):
            slopes[:, span] += _replaced(back, out, 0) * weight[:, None]
            slopes[:, -1] += back[:, out].sum(axis=1) * weight
            uses[span] += 1
            uses[span][out] -= 1
            uses[-1] += len(out)
        steps.append((0, np.append(tokens, len(vectors) - 1), slopes.T, uses))
        steps.append((1, np.arange(CONTEXT), np.array([np.einsum("dn,dn->d", back, part) for part in before]), None))
        for part, rows, slopes, uses in steps:
            rows, times, slope = _summed(rows, slopes, uses, slots[part])
            total = np.take(sums[part], rows, axis=0) + slope * slope
            sums[part][rows] = total
            seen[part][rows] += times
            self.parts[part][rows] = np.take(self.parts[part], rows, axis=0) - rate * slope / np.sqrt(total)

    def log10(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each target after its context."""
        hidden = self.hidden(contexts)
        out = _log_share(hidden, self.parts[2], self.classes_of(targets))
        grouped = np.flatnonzero((targets >= self.head) & (targets < self.head + self.n_words))
        word = targets[grouped] - self.head
        order = np.argsort(word // self.size, kind="stable")
        edges = np.searchsorted(word[order] // self.size, np.arange(-(-self.n_words // self.size) + 1))
        for group in np.flatnonzero(np.diff(edges)):
            at = order[edges[group]:edges[group + 1]]
            first = group * self.size
            out[grouped[at]] += _log_share(hidden[grouped[at]], self.parts[3][first:first + self.size], word[at] - first)
        return out / np.log(10)


def _squashed(x: np.ndarray) -> np.ndarray:
    """The logistic function of ``x``, in its place."""
    np.maximum(x, -30, out=x)
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _replaced(columns: np.ndarray, places: np.ndarray, value: np.ndarray | int) -> np.ndarray:
    """``columns`` with ``value`` at ``places``; the same array if there are none."""
    if len(places):
        columns = columns.copy()
        columns[:, places] = value
    return columns


def _log_share(hidden: np.ndarray, rows: np.ndarray, own: np.ndarray, batch: int = 1024) -> np.ndarray:
    """Log of the share that each one's ``own`` row has among all ``rows``."""
    out, turned, ones = np.empty(len(own)), np.ascontiguousarray(rows.T), np.ones(len(rows), np.float32)
    room = np.empty((min(batch, len(own)), len(rows)), np.float32)  # used again, as fresh memory costs more than the sums
    # No score is beyond the product of the two longest vectors.
    longest = [np.einsum("nd,nd->n", x, x).max(initial=0) ** 0.5 for x in (hidden, rows)]
    small = longest[0] * longest[1] <= 60
    for i in range(0, len(own), batch):
        part = hidden[i:i + batch]
        scores = np.matmul(part, turned, out=room[:len(part)])
        if not small and (scores.max() > 60 or scores.min() < -60):
            scores -= scores.max(axis=1, keepdims=True)  # keeps exp() finite
        mine = scores[np.arange(len(scores)), own[i:i + batch]].astype(np.float64)
        out[i:i + batch] = mine - np.log(np.exp(scores, out=scores) @ ones)
    return out


def _summed(rows: np.ndarray, values: np.ndarray, uses: np.ndarray | None, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``rows``, how often each is used (once where not stated), and the sum of the ``values`` that belong to it.

    ``slots`` has a number for each possible row, used to find equal ones without sorting; what it holds before doesn't matter.
    """
    each = np.arange(len(rows))
    slots[rows] = each
    found = rows[slots[rows] == each]
    slots[found] = each[:len(found)]
    at, width = slots[rows], values.shape[1]
    cells = (at[:, None] * width + np.arange(width)).ravel()
    total = np.bincount(cells, values.ravel(), len(found) * width).reshape(-1, width)
    return found, np.bincount(at, uses, len(found)).astype(np.int64), total.astype(np.float32)


def learned_vectors(docs: DataFrame, counts: Counts) -> DataFrame:
    """What each task learns from every position of its texts: ``part`` and ``row`` of a vector, its ``n`` uses and values."""
    names = [f"v{i}" for i in range(WIDTH + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, random = Network(counts), np.random.default_rng(3)
        sums = [np.full_like(p, 0.1) for p in net.parts]
        seen, slots = ([np.zeros(len(p), np.int64) for p in net.parts] for _ in range(2))
        for batch in tokens.slices(batches):
            classes, starts, *_ = _encoded(batch.column("text"), counts)
            place = np.arange(len(classes)) - np.repeat(starts[:-1], np.diff(starts))
            classes, place = (np.concatenate([np.zeros(CONTEXT, np.int64), x]) for x in (classes, place))
            for i in random.permutation(-(-(len(classes) - CONTEXT) // BATCH)) * BATCH:
                net.learn(classes[i:i + BATCH + CONTEXT], place[i:i + BATCH + CONTEXT], random, sums, seen, slots)
        for part, (values, times) in enumerate(zip(net.parts, seen)):
            rows = np.flatnonzero(times)
            columns = [values[rows, i] if i < values.shape[1] else np.zeros(len(rows), np.float32) for i in range(WIDTH + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), part, np.int32)), pa.array(rows.astype(np.int32)), pa.array(times[rows]), *map(pa.array, columns)],
                ["part", "row", "n", *names])

    # The number of networks depends on the text, not on files or cores, so that each has enough to learn from
    # and what all of them send stays in proportion to the text.
    size = max(PART_TOKENS, WORD_TOKENS * counts.n_classes)
    return docs.select("text").coalesce(max(1, -(-counts.total // size))).mapInArrow(
        run, "part int, row int, n long, " + ", ".join(f"{n} float" for n in names))


def train(docs: DataFrame, counts: Counts) -> Network:
    """Train on every document of ``docs``, in parallel, and average."""
    net, names = Network(counts), [f"v{i}" for i in range(WIDTH + 1)]
    found = learned_vectors(docs, counts).groupBy("part", "row").agg(
        *[(F.sum(F.col(n) * F.col("n")) / F.sum("n")).cast("float").alias(n) for n in names]).toArrow()  # a row per vector
    part, row = found["part"].to_numpy(), found["row"].to_numpy()
    values = np.column_stack([found[n].to_numpy() for n in names])
    for i, own in enumerate(net.parts):
        own[row[part == i]] = values[part == i, :own.shape[1]]
    return net


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by a model of ``training`` (both with ``text``).

    Adds to ``doc_id``: ``n_tokens`` (words and the end), ``n_known`` (those seen
    in training), ``train_tokens``, ``base_score`` (log10 probability by counts
    plus one) and ``score`` (by the network). Null texts are empty: one token.
    """
    table = staged(count_words(training), "word-counts")
    counts = summarise(table, training.count())
    net = train(training, counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches):
            classes, starts, place, words, first = _encoded(batch.column("text"), counts)
            n = batch.num_rows
            text = np.repeat(np.arange(n), np.diff(first))
            total = np.add.reduceat(net.log10(_contexts(classes, starts, counts.n_classes), classes), starts[:-1])
            common = place >= 0
            known = np.log10(counts.counts[place[common]] + 1)
            other = place[common] >= counts.other
            # Words outside the table of common ones are looked up later, by a join.
            rare = ~common
            rare_n = np.bincount(text[rare], minlength=n)
            rare_words = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(rare_n)]), pa.int32()), words.filter(pa.array(rare)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(first) + 1), pa.array(np.bincount(text[common], minlength=n)),
                pa.array(total), pa.array(np.bincount(text[common], known, n).astype(np.float64)),
                pa.array(np.bincount(text[common][other], known[other], n).astype(np.float64)),
                pa.array(np.bincount(text[place >= counts.other], minlength=n) + rare_n), rare_words,
            ], ["doc_id", "n_tokens", "n_known", "net", "known", "other", "n_other", "rare"])

    parts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, net double, known double, other double, n_other long, rare array<string>")
    parts = staged(parts.withColumn("row", F.monotonically_increasing_id()), "token-scores")
    looked_up = parts.select("row", F.explode("rare").alias("word")).join(table, "word").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    rare_log, rare_known = F.coalesce("rare_log", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    end = float(np.log10(counts.end + 1))
    base = F.col("known") + rare_log + end - F.col("n_tokens") * float(np.log10(counts.total + counts.distinct + 1))
    model = F.col("net") + F.col("other") + rare_log - F.col("n_other") * float(np.log10(max(1, counts.other_room())))
    return parts.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + rare_known + int(counts.end > 0)).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"), base.alias("base_score"), model.alias("score"))
