"""The corpus queries over a small made-up data folder, against plain Python versions of what they state."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
import xxhash

from wayfarer.llm import queries

FRENCH, ENGLISH = "le la que des eau tion".split(), "the and ing of ed ly".split()


def words_of(text):
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for blank in "\t\n\x0b\x0c\r":
        text = text.replace(blank, " ")
    return [w for w in text.split(" ") if w]


@pytest.fixture(scope="module")
def texts():
    """Texts of two invented languages by id: some copied, one nearly, and empty, blank, null, short and very long ones."""
    r = random.Random(7)
    out = {i: " ".join("".join(r.choices((ENGLISH, FRENCH)[i % 2], k=r.randint(1, 4))) for _ in range(80)) for i in range(160)}
    out |= {160: out[3], 161: out[4].replace(" ", "\n").upper(), 162: out[5] + " more", 163: "", 164: None, 165: " \t", 166: "One",
            167: " ".join(r.choices(ENGLISH, k=60_000)), 168: "<P> the"}
    return out


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 10 == 0 else ("en", "fr")[i % 2], f"s{i % 3}") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def remainder(i, n):
    return zlib.crc32(str(i).encode()) % n


def test_languages(spark, folder, texts):
    got = {r.doc_id: r for r in queries.predicted_languages(spark, folder).collect()}
    assert got.keys() == texts.keys() and all(r.held_out == (remainder(i, 4) == 2) for i, r in got.items())
    assert all(got[i].lang_pred == ("en", "fr")[i % 2] for i in range(160))
    assert [got[i].lang_pred for i in (163, 164, 165)] == ["und"] * 3


def test_rearranged_texts_are_restored(spark, folder, texts):
    got = queries.rearranged_texts(spark, folder).collect()
    assert {r.doc_id: r.restored_sha256 for r in got} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
    assert {r.form for r in got if r.doc_id in (163, 164, 168)} == {"plain"}


def test_filter_interactions(spark, folder, texts):
    got = queries.filter_interactions(spark, folder).collect()
    assert len(got) == 3 * 120 * 5
    # The last filter of every order leaves the texts that pass all five.
    copies = {160, 164}
    passing = Counter(f"s{i % 3}" for i, t in texts.items() if i not in copies and (w := (t or "").split()) and len(w) >= 50
                      and 100 * len(set(w)) >= 65 * len(w) and 100 * sum("A" <= c <= "Z" for c in t) <= 5 * len(t))
    assert {(r.part, r.kept) for r in got if r.step == 5} == {(f"s{k}", passing[f"s{k}"]) for k in range(3)}


def test_word_counts_of_the_language_model(spark, folder, texts):
    training = Counter(w for i, t in texts.items() if remainder(i, 7) != 2 for w in [*words_of(t), ""])
    total, distinct = sum(training.values()), len(training)
    for r in queries.text_scores(spark, folder).collect():
        tokens = [*words_of(texts[r.doc_id]), ""]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            remainder(r.doc_id, 7) == 2, len(tokens), sum(w in training for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((training[w] + 1) / (total + distinct + 1)) for w in tokens))


def test_fingerprints_and_groups(spark, folder, texts):
    prints = {}
    for i, t in texts.items():
        w = words_of(t)
        shingles = [" ".join(w[k:k + 4]) for k in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in range(5):  # smallest id that is reachable over close fingerprints
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_groups(spark, folder).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_quality_scores(spark, folder, texts):
    got = queries.quality_scores(spark, folder).collect()
    assert {r.doc_id for r in got} == texts.keys()
    assert all(r.held_out == (remainder(r.doc_id, 5) == 0) and r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in got)
