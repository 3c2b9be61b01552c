"""Language identification on made-up languages: accuracy on unseen texts, exact filters and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from wayfarer.llm import language_id

# Made-up syllables; the languages share some of them.
SYLLABLES = {"aa": "th ing er on re an", "bb": "sch ung er en ä ge", "cc": "ció os er la ñ que", "dd": "のは がで した ます いる"}


def sentence(r: random.Random, lang: str, n: int) -> str:
    own = SYLLABLES[lang].split()
    return " ".join("".join(r.choices(own, k=r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def filters(spark):
    r = random.Random(5)
    rows = [(lang, sentence(r, lang, 80)) for lang in SYLLABLES for _ in range(60)]
    rows += [(None, "x"), ("aa", None), ("aa", ""), ("ee", "12 34")]
    return language_id.fit(spark.createDataFrame(rows, "lang string, text string").repartition(3))


def test_unseen_texts(spark, filters):
    r = random.Random(6)
    langs = [random.Random(i).choice(list(SYLLABLES)) for i in range(400)]
    docs = spark.createDataFrame([(i, sentence(r, lang, 12), "zz") for i, lang in enumerate(langs)], "doc_id long, text string, lang_pred string")
    got = {row["doc_id"]: row for row in language_id.identify(docs, filters).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, lang in enumerate(langs)) >= 396
    assert all(0.5 < row["score"] <= 1 for row in got.values())


def test_odd_texts(spark, filters):
    texts = [None, "", "12 + 3 = ́", "\n", "Ψ", "THING!!", "thing " * 200_000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "thing"), (5, "THING!!")], "doc_id long, text string")
    got = [(r["doc_id"], r["lang_pred"], r["score"] > 0) for r in language_id.identify(docs, filters).collect()]
    assert sorted(got, key=repr) == sorted([
        *((i, "und", False) for i in range(4)), (4, filters.languages[0], False),
        *((i, "aa", True) for i in (5, 5, 6, None))], key=repr)
    assert language_id.identify(docs.limit(0), filters).count() == 0
    untaught = language_id.fit(spark.createDataFrame([], "lang string, text string"))
    assert {r["lang_pred"] for r in language_id.identify(docs, untaught).collect()} == {"und"}


def test_filters_have_all_their_grams_and_few_others():
    r = np.random.default_rng(1)
    grams = r.integers(0, 2**63, 40_000).astype(np.uint64)
    owners = r.integers(0, 70, 40_000)  # more languages than one word of bits holds
    made = language_id.LanguageFilters.build([f"l{i}" for i in range(70)], grams, owners)
    masks = made.masks(grams)
    assert (masks[np.arange(len(grams)), owners // 64] >> (owners % 64).astype(np.uint64) & np.uint64(1)).all()
    others = made.masks(r.integers(0, 2**63, 200_000).astype(np.uint64))
    measured = np.array([(others[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(70)])
    assert np.abs(measured - made.false_share).max() < 0.005 and measured.max() < 0.2


def test_counts_equal_plain_counts(spark):
    docs = spark.createDataFrame([("l", "Ab ab, é1x"), ("l", "ab"), ("m", "b")], "lang string, text string")
    pack = lambda a, b, c: ord(a) << 42 | ord(b) << 21 | ord(c)
    got = {(r["lang"], r["gram"]): r["n"] for r in language_id.count_grams(docs).collect()}
    assert got == {("l", pack(" ", "a", "b")): 3, ("l", pack("a", "b", " ")): 3, ("l", pack(" ", "é", " ")): 1,
                   ("l", pack(" ", "x", " ")): 1, ("m", pack(" ", "b", " ")): 1}
    assert language_id.LanguageFilters.build(["l"], np.zeros(0, np.uint64), np.zeros(0, np.int64)).shares(pa.array(["ab"]))[0, 0] == 0
