"""Fill-in-the-middle against a plain Python version of the same cuts, and its way back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import fill_middle

# Made up: mixed widths of characters, marks inside a text, blanks, and texts of one kind only.
TEXTS = ["", None, "a", "ä", "plain words here", "Größe 12 – naïve 日本語 text 🙂🙂 end", "🙂", "x<P>y", "<", "S>a<S", " \n\t",
         "日本語" * 50, "wörd " * 3000, "a" * 5000, "́combining", "aé€\U0001f600" * 7]


def expected(i, text, seed, unit):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S) if unit == "word" else list(text)
    digest = hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["word", "char"])
def test_every_text_is_cut_as_stated_and_restored(spark, unit):
    rows = [(100 * k + i, text) for k in range(12) for i, text in enumerate(TEXTS)]
    rows += [(None, "no id at all"), rows[5], rows[5]]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in rows], "doc_id long, text string, form string, `a.b` int")
    made = fill_middle.fill_in_middle(docs, seed=3, unit=unit)
    assert made.columns == ["doc_id", "a.b", "text", "n_units", "form", "prefix_chars", "middle_chars"]
    got = made.withColumn("restored", fill_middle.restored(F.col("text"), F.col("form"))).collect()
    found = sorted(((r["doc_id"] or -1, r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"], r["restored"])
                    for r in got), key=repr)
    assert found == sorted(((i or -1, *expected(i, t, 3, unit), t or "") for i, t in rows), key=repr)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_no_rows_and_unknown_units(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.fill_in_middle(docs).count() == 0
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(docs, unit="line")


def test_index_converts_both_ways():
    text = "".join(t or "" for t in TEXTS)
    index = fill_middle.MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    places = np.concatenate([[0], np.cumsum([len(c.encode()) for c in text])])
    assert (index.bytes(chars) == places).all() and (index.chars(places) == chars).all()
    assert len(index.at) == sum(ord(c) > 127 for c in text)
