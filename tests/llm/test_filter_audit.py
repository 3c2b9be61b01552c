"""The audit of filters against applying them one by one in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from wayfarer.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, failed string"


def checks():
    return {"x": F.col("text").contains("x"), "y": F.col("text").contains("y"), "z": F.length("text") < 3}


def run(spark, docs, labels):
    rows = filter_audit.numbered(docs, F.col("source"), checks())
    filters = ["x", "y", "z", "c"]
    failing = filter_audit.failing_ids(rows, {"c": filter_audit.later_copies(rows)}, filters)
    return filter_audit.audit(rows, failing, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), filters)


def test_audit_equals_applying_the_filters(spark):
    r = random.Random(2)
    made = [(i, "".join(r.choices("abxy", weights=[6, 4, 1, 1], k=r.randint(0, 6))), r.choice(["s", "t", None]), "old") for i in range(300)]
    made += [(300 + i, "copied", "s", None) for i in range(200)]  # a frequent text
    made += [(7, None, "u", None), (8, "", "", None), made[9], made[9], (None, "copied", "s", None), (None, None, None, None)]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 500, 2)] + [(4, 1, 1), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}

    smallest = {}
    for i, text, *_ in made:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    failed = {}
    for i, text, source, _ in made:
        own = {f for f in "xy" if f in (text or "")} | ({"z"} if text is not None and len(text) < 3 else set())
        if i is not None and i > smallest[text or ""]:
            own.add("c")
        failed.setdefault(source or "", []).append((own, i in good, i in toxic))
    expected = {}
    for part, rows in failed.items():
        taken, steps = dict.fromkeys("xyzc", 0), {}
        for order in permutations("xyzc"):
            left, gone = rows, []
            for step, f in enumerate(order, 1):
                removed = [row for row in left if f in row[0]]
                redundant = sum(f in row[0] for row in gone)
                left, gone = [row for row in left if f not in row[0]], gone + removed
                taken[f] += len(removed)
                steps["".join(order), step] = (f, len(left), len(removed), redundant, sum(row[0] == {f} for row in rows),
                                               sum(row[1] for row in removed), sum(row[2] for row in removed))
        expected |= {(part, *place): (*counts, taken[f]) for place, (f, *counts) in steps.items()}

    got = run(spark, spark.createDataFrame(made, SCHEMA).repartition(5), labels).collect()
    assert len(got) == len(expected)
    assert {tuple(row[:3]): tuple(row[3:]) for row in got} == expected


def test_rows_stay_out_of_the_driver(spark, capsys):
    """A small file may hold many rows, and more once they are exploded, so no join on rows gathers them for a broadcast."""
    docs = spark.createDataFrame([(i, "xy"[i % 2] * (i % 7), "s", None) for i in range(50)], SCHEMA)
    rows = filter_audit.numbered(docs, F.col("source"), checks())
    copies = filter_audit.later_copies(rows)
    failing = filter_audit.failing_ids(rows, {"c": copies}, ["x", "y", "z", "c"])
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    for df in (copies, filter_audit._counts(rows, failing, labels, 4)):
        df.explain()
        plan = capsys.readouterr().out
        assert re.search(r"SortMergeJoin \[(row|digest)#", plan)
        assert not re.search(r"BroadcastHashJoin \[(row|doc_id|digest)#", plan)


def test_nothing_to_audit(spark):
    sound = spark.createDataFrame([(1, "aaa", "s", None), (2, "bbb", "s", None)], SCHEMA)
    got = run(spark, sound, []).collect()
    assert len(got) == 96 and all(row["kept"] == 2 and row["removed"] == row["shapley"] == 0 for row in got)
    assert run(spark, sound.limit(0), []).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit(sound, sound, sound, ["x", "x"])
