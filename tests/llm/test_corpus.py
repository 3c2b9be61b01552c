"""The corpus operators on small made-up rows, against plain Python versions of what they state."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wayfarer.llm import (
    classifier, decontamination, language_model, line_dedup, mixing, quality_rules, simhash, tokens, url_rules, warc)
from wayfarer.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words_of(text):
    return [w for w in SPACE.split(text or "") if w]


def invented(seed: int, n: int) -> str:
    """Made-up text of ``n`` words, with a line end after every tenth."""
    r = random.Random(seed)
    out = ["".join(r.choice("abcdefghij") for _ in range(r.randint(3, 8))) for _ in range(n)]
    return "\n".join(" ".join(out[i:i + 10]) for i in range(0, n, 10))


@pytest.fixture(scope="module")
def rows():
    """Ordinary, copied, nearly copied, empty, null, blank, very long and repeated rows, and null columns."""
    base = [invented(i, 120) for i in range(12)]
    texts = [*base, base[0], base[1].replace(base[1].split()[50], "changed", 1), "", None, " \t\n ", "one", invented(99, 30_000), base[2]]
    out = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return [*out, out[3], (None, base[4], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_statistics(docs, rows):
    for r, text in ((r, r["text"]) for r in quality_rules.text_statistics(docs, ("doc_id", "text")).collect()):
        w, seen = words_of(text), {}
        for i in range(len(w) - 4):
            seen.setdefault(tuple(w[i:i + 5]), []).append(i)
        repeats = {i + k for v in seen.values() if len(v) > 1 for i in v for k in range(5)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(repeats), len(lines) - len(set(lines)))


def test_rules_learn_a_planted_threshold(spark):
    texts = [(i, invented(i, 60) + (" ###" * 20 if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i, _ in texts] + [(None, 1), (3, None)], "doc_id long, quality int")
    # Marks of one kind, spread out so that the base checks pass.
    docs = spark.createDataFrame([(i, re.sub(" ###", lambda m, c=iter(range(99)): f" #{next(c)}", t)) for i, t in texts], "doc_id long, text string")
    statistics = quality_rules.text_statistics(docs)
    rules = quality_rules.learn_rules(statistics, labels)
    judged = quality_rules.judge(statistics, rules).collect()
    assert rules and all(r["kept"] == (r["doc_id"] % 4 != 0) for r in judged)
    assert quality_rules.learn_rules(statistics, labels.limit(0)) == []


def test_lines_repeated_earlier_go(spark, docs, empty):
    run = "a run of five words\nand one more such line"
    made = spark.createDataFrame([
        (1, f"first of all here stands\n{run}\nshort", "x"), (2, f"{run}\n\nshort\nsomething else that is new", "y"),
        (3, None, None), (4, f"{run}\n{run}", "z"), (None, run, None)], "doc_id long, text string, n_deleted_lines string")
    got = {r["doc_id"]: r for r in line_dedup.dedup_lines(made).collect()}
    assert got[1]["text"].startswith("first of all") and got[1]["n_deleted_lines"] == 0
    # "short" goes too: with the line before it, it is a run that the first document has.
    assert got[2]["text"] == "something else that is new"
    assert got[3]["text"] is None and got[4]["text"] == "" and got[None]["text"] == ""
    assert line_dedup.dedup_lines(docs).count() == docs.count()
    assert line_dedup.dedup_lines(empty).count() == 0


@pytest.mark.parametrize("min_words", [1, 5, 8])
def test_deleted_lines_are_those_of_earlier_runs(spark, min_words):
    r = random.Random(min_words)
    # Made-up lines of one to seven words from a small stock, so that runs meet in many ways, with blank ones between.
    stock = [" ".join(f"w{i}" for _ in range(1 + i % 7)) for i in range(12)] + ["", " "]
    texts = {i: "\n".join(r.choices(stock, weights=[9, 7, 5] + [1] * 11, k=r.randint(1, 14))) for i in range(150)}
    seen, want = set(), {}
    for i, text in texts.items():
        lines = [(n, x, len(words_of(x))) for n, x in enumerate(text.split("\n")) if words_of(x)]
        cut = set()
        for end in range(1, len(lines) + 1):
            for start in range(end):
                run = lines[start:end]
                if sum(x[2] for x in run) >= min_words:
                    key = tuple(x[1] for x in run)
                    if key in seen:
                        cut |= set(range(run[0][0], run[-1][0] + 1))
                    seen.add(key)
        want[i] = [x for n, x, _ in lines if n not in cut]
    made = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(made, min_words).collect()}
    assert {i: [x for x in text.split("\n") if words_of(x)] for i, text in got.items()} == want


def test_every_line_survives_somewhere(docs, rows):
    left = "\n".join(r["text"] or "" for r in line_dedup.dedup_lines(docs).collect()).split("\n")
    assert {x for r in rows for x in (r[1] or "").split("\n") if words_of(x)} == {x for x in left if words_of(x)}


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (200, 200)]
    random.Random(1).shuffle(chain)
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_all_close_fingerprints_are_linked():
    r = np.random.default_rng(2)
    base = r.integers(0, 2**63, 40).astype(np.uint64)
    near = base[:20] ^ np.uint64(0b1011) ^ np.uint64(1 << 60)
    prints = np.unique(np.concatenate([base, near]))
    found = np.arange(len(prints))
    for bucket in range(16):
        own = np.flatnonzero(np.bitwise_count(prints >> np.uint64(60) ^ np.uint64(bucket)) <= 2)
        root = simhash._groups_in_bucket(prints[own], bucket, 4, 2)
        found[own] = np.minimum(found[own], own[root])
    assert len(set(found.tolist())) == 40


def test_near_duplicates(docs, rows, empty):
    got = simhash.near_duplicates(docs).collect()
    groups = {(r["doc_id"], r["component_id"]) for r in got}
    assert len(got) == len(rows) and {(12, 0), (19, 2), (14, 14), (15, 14), (16, 14), (None, 4)} <= groups
    kept = [r["doc_id"] for r in simhash.keep_one(docs).collect()]
    assert len(kept) == len(set(kept)) and {12, 19, 15, 16, None}.isdisjoint(kept)
    assert simhash.near_duplicates(empty).count() == simhash.keep_one(empty).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, max_bits=3)


def test_benchmark_items_are_found(spark, rows, empty):
    items = spark.createDataFrame(
        [(7, " ".join(rows[5][1].split()[40:75])), (8, invented(500, 30)), (9, None), (10, "ONE"), (7, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(5, 7), (17, 10)}
    assert decontamination.without_items(docs, items).count() == len(rows) - 2
    assert decontamination.find_items(docs, items.limit(0)).count() == decontamination.find_items(empty, items).count() == 0


def test_mix_meets_its_targets(spark, empty):
    made = [(i, invented(i, 50 + i % 90), "abc"[min(i % 7, 2)] if i % 11 else None) for i in range(900)] + [(None, None, "a"), (5, "", "b")]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string").withColumn("size", F.lit("old"))
    mixed = mixing.mix(docs, mixing.cyclic_weights())
    got = mixed.groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    total = sum(len(words_of(t)) for _, t, _ in made)
    assert sum(r["target"] for r in got) == pytest.approx(total)
    assert all(r["taken"] == pytest.approx(r["target"], rel=0.02) and r["target"] <= 3 * r["source_size"] for r in got)
    assert mixed.where("taken > 3 * size").count() == 0 and mixed.count() == len(made)
    again = mixing.mix(docs.repartition(5), mixing.cyclic_weights())
    assert sorted(mixed.select("doc_id", "taken").na.fill(-1).collect()) == sorted(again.select("doc_id", "taken").na.fill(-1).collect())
    assert mixing.mix(empty, mixing.cyclic_weights()).count() == 0


def test_copies_take_blocks_of_their_own(spark):
    made = [(1, invented(1, 50), "a")] * 4000 + [(i, invented(i, 90), "abc"[i % 3]) for i in range(2, 900)] + [(None, "x y", None)] * 3
    mixed = mixing.mix(spark.createDataFrame(made, "doc_id long, text string, source string"), mixing.cyclic_weights())
    got = mixed.where("source is not null").groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert mixed.count() == len(made) and len(got) == 3 and all(r["taken"] == pytest.approx(r["target"], rel=0.01) for r in got)
    assert mixed.where("taken > 3 * size").count() == 0


def test_equal_sources_share_the_whole_corpus(spark):
    sources = spark.createDataFrame([(i, 1.0, 100) for i in range(4)], "party long, weight double, source_size long")
    assert [r["target"] for r in mixing.source_targets(sources).collect()] == [100] * 4


def test_apportionment_by_highest_quotients(spark):
    weights = [5300, 2400, 2300, 10, 10, 1]
    parties = spark.createDataFrame([(i, float(w), 100) for i, w in enumerate(weights)], "party long, weight double, seats long")
    seats = [0] * len(weights)
    for _ in range(100):
        best = max(range(len(weights)), key=lambda i: (weights[i] / (2 * seats[i] + 1), -i))
        seats[best] += 1
    assert [r["won"] for r in mixing.apportion(parties, []).orderBy("party").collect()] == seats


def test_url_rules(spark):
    cases = [
        ("https://Example.com/en/1?q=1", "example.com", "/en/1", "example.com/en/", "block"),
        ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/fr/x#y", "a.net", "/fr/x", "net/fr/", "block"), ("http://a.net?x=/fr/", "a.net", "", None, None),
        (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("no scheme", "", "", None, "allow")]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/fr/")]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    for r in url_rules.filter_urls(pages, rules).collect():
        _, host, path, rule, verdict = cases[r["page_id"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] == (verdict or r["verdict"])
    assert url_rules.filter_urls(pages.limit(0), rules).count() == 0


def test_mined_url_rules_need_all_their_tokens(spark):
    labelled = spark.createDataFrame(
        [(["h:a", "p:x"], "block")] * 20 + [(["h:a", "p:y"], "allow")] * 20 + [(["h:b", "p:x"], "allow")] * 20, "tokens array<string>, verdict string")
    rules = url_rules.mine_rules(labelled)
    got = url_rules.match_rules(labelled, rules)
    assert got.where("verdict != mined_verdict").count() == 0 and got.count() == 60


def test_archives_read_back_whole(spark, tmp_path):
    page = "<p>" + "ä" * 600
    made = [(1, "http://a/\r\nX: 1", page), (2, None, page), (3, "u", page), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (None, "u", "x" * 5000)]
    made += [(i, "u", invented(i, 300)) for i in range(10, 60)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string").repartition(3)
    got = {r["page_id"]: r for r in warc.archive(spark, pages, f"{tmp_path}/archives").collect()}
    assert len(got) == len(made)
    for i, _, html in made:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 3) if i in (1, 2) else ("response", None))
    assert warc.archive(spark, pages.limit(0), f"{tmp_path}/none").count() == 0


def test_classifier_on_held_out_rows(spark, docs):
    texts = [(i, invented(i, 60) if i % 3 else invented(i, 60).upper().replace(" ", "!! ")) for i in range(600)]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    vectors, network = classifier.fit(made, labels)
    got = classifier.score(made, vectors, network).where("doc_id >= 400").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in got) and len(got) == 200
    odd = classifier.score(docs, vectors, network).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert classifier.fit(docs, labels.limit(0))[1].probability(np.zeros((1, 2 * classifier.DIMENSIONS + 1)))[0] == 0.5


def test_classifier_tells_vocabularies_apart(spark):
    r = random.Random(3)
    vocabularies = [invented(seed, 2000).split() for seed in (71, 72)]  # made-up words, all in small letters
    made = spark.createDataFrame([(i, " ".join(r.choices(vocabularies[i % 2], k=60))) for i in range(900)], "doc_id long, text string")
    vectors, network = classifier.fit(made, spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int"))
    got = classifier.score(made, vectors, network).where("doc_id >= 600").collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in got) > 0.97 * len(got)


def test_language_model(spark, docs, empty):
    r = random.Random(4)
    pairs = [("red", "apple"), ("blue", "sky"), ("green", "tree"), ("old", "house")]
    made = spark.createDataFrame([(i, " ".join(" ".join(r.choice(pairs)) for _ in range(300))) for i in range(200)], "doc_id long, text string").coalesce(1)
    got = language_model.score(made, made.where("doc_id < 150")).where("doc_id >= 150").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > 0.9 * got[1]  # it knows which word follows which
    scored = {row["doc_id"]: row for row in language_model.score(docs, made).collect()}
    assert scored[15]["n_tokens"] == 1 and scored[17]["n_known"] == 1
    assert language_model.score(docs, empty).where("n_known > 0").count() == 0


def test_scores_do_not_depend_on_partitions(spark):
    r = random.Random(5)
    pairs = [(f"one{i}", f"two{i}") for i in range(60)]
    made = spark.createDataFrame([(i, " ".join(" ".join(r.choice(pairs)) for _ in range(100))) for i in range(640)], "doc_id long, text string")
    scores = [language_model.score(made, made.where("doc_id < 500").repartition(n)).where("doc_id >= 500").agg(F.sum("score"), F.sum("base_score")).first()
              for n in (1, 64)]
    assert scores[1][0] == pytest.approx(scores[0][0], rel=0.01) and all(s > 0.9 * base for s, base in scores)


def test_class_probabilities_sum_to_one():
    counts = language_model.Counts(None, np.array([5, 3, 2]), 4, 20, 8)
    counts.words = [None] * 3
    net = language_model.Network(counts)
    net.parts[2] += np.random.default_rng(0).normal(0, 1, net.parts[2].shape).astype(np.float32)
    contexts = np.zeros((language_model.CONTEXT, counts.n_classes), np.int16)
    assert (10 ** net.log10(contexts, np.arange(counts.n_classes))).sum() == pytest.approx(1, abs=1e-5)


def test_less_frequent_words_are_predicted_from_context(spark):
    r = random.Random(8)
    pairs = [(f"first{i}", f"second{i}") for i in range(400)]
    made = spark.createDataFrame([(i, " ".join(" ".join(r.choice(pairs)) for _ in range(300))) for i in range(400)], "doc_id long, text string").coalesce(1)
    counts = language_model.summarise(language_model.count_words(made), made.count())
    assert counts.n_classes == 802
    net = language_model.train(made, counts)
    contexts = np.full((language_model.CONTEXT, 802), 3, np.int32)
    assert (10 ** net.log10(contexts, np.arange(802))).sum() == pytest.approx(1, abs=1e-4)
    got = language_model.score(made, made).agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > 0.9 * got[1]


def test_network_learns_from_every_position(spark, docs):
    counts = language_model.summarise(language_model.count_words(docs), docs.count())
    uses = language_model.learned_vectors(docs, counts).where("part = 0").agg(F.sum("n")).first()[0]
    assert uses == language_model.CONTEXT * counts.total


def test_sums_of_equal_rows():
    r = np.random.default_rng(1)
    rows, values, uses = r.integers(0, 30, 200), r.normal(size=(200, 3)).astype(np.float32), r.integers(0, 6, 200)
    slots = r.integers(0, 200, 40)  # whatever an earlier call has left there
    for given in (None, uses):
        found, times, total = language_model._summed(rows, values, given, slots)
        assert sorted(found) == sorted(set(rows.tolist()))
        for row, n, own in zip(found, times, total):
            assert n == (np.ones(200) if given is None else given)[rows == row].sum()
            assert own == pytest.approx(values[rows == row].sum(axis=0), abs=1e-5)


def test_a_step_learns_nothing_across_texts():
    counts = language_model.Counts([None] * 3, np.array([5, 3, 2]), 4, 20, 8)
    context = language_model.CONTEXT
    made = []
    for before in (0, 1):  # the token before the text's first one belongs to another text
        net = language_model.Network(counts)
        sums, seen, slots = [np.full_like(p, 0.1) for p in net.parts], *([np.zeros(len(p), np.int64) for p in net.parts] for _ in range(2))
        tokens_ = np.array([before] * context + [2, 2, 4])
        net.learn(tokens_, np.array([0] * context + [0, 1, 2]), np.random.default_rng(3), sums, seen, slots)
        assert seen[0].sum() == 3 * context and seen[0][before] == 0
        made.append(net.parts)
    assert all(np.array_equal(a, b) for a, b in zip(*made))


def test_pipeline_stages_take_odd_rows(spark, docs, tmp_path):
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, invented(7, 120)[:200])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r["doc_id"] for r in out.collect()}
    assert set(range(12)) - {7} <= ids and ids.isdisjoint({7, 12, 14, 15, 16, 17})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs.limit(0), str(tmp_path))
        assert left.columns == docs.columns and left.count() == 0
    # Columns that share a name with the stages' own keep their values.
    clashing = docs.withColumn("_key", F.lit("k")).withColumn("n_deleted_lines", F.lit("n")).withColumn("_row", F.lit("r"))
    for _, stage in corpus_pipeline.STAGES[:2]:
        left = stage(spark, clashing, str(tmp_path))
        assert left.columns == clashing.columns
        assert {tuple(r) for r in left.select("_key", "n_deleted_lines", "_row").collect()} == {("k", "n", "r")}
