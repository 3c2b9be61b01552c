"""Compaction of year partitions, stopped at each of its steps."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wayfarer.sources import store
from wayfarer.sources.compaction import compact_years, data_files

YEARS = (2014, 2015, 2016)


def rows(df):
    return Counter(map(tuple, df.select("Year", "n", "text").collect()))


@pytest.fixture
def scattered(spark, tmp_path):
    """A made-up store of many small files, some in a folder that an append made, with repeated rows and nulls."""
    path = f"{tmp_path}/store"
    made = spark.range(600).select(
        (F.col("id") % 3 + 2014).cast("int").alias("Year"), (F.col("id") % 7).alias("n"), F.when(F.col("id") % 5 > 0, "ä b ").alias("text"))
    store.write_years(made.repartition(6), path)
    made.where("Year = 2015").drop("Year").limit(9).write.parquet(f"{path}/Year=2015/arrived-1")
    return path


def test_chosen_years_become_one_file(spark, scattered):
    before, files = rows(store.read_years(spark, scattered)), data_files(spark, scattered)
    assert compact_years(spark, scattered, years=[2015, 1999]) == {2015: 1}
    after = data_files(spark, scattered)
    assert {f: n for f, n in after.items() if "Year=2015" not in f} == {f: n for f, n in files.items() if "Year=2015" not in f}
    assert len([f for f in after if "Year=2015" in f]) == 1
    assert rows(store.read_years(spark, scattered)) == rows(spark.read.parquet(scattered)) == before
    assert compact_years(spark, scattered) == {2014: 1, 2016: 1} and compact_years(spark, scattered) == {}
    assert len(data_files(spark, scattered)) == 3 and rows(store.read_years(spark, scattered)) == before


def test_large_years_become_several_files(spark, scattered):
    before = rows(store.read_years(spark, scattered))
    size = sum(n for f, n in data_files(spark, scattered).items() if "Year=2015" in f)
    assert compact_years(spark, scattered, years=[2015], target_bytes=size // 3)[2015] == 3
    assert rows(store.read_years(spark, scattered)) == before


@pytest.mark.parametrize("step", range(6))
@pytest.mark.parametrize("late", [False, True])
def test_stops_lose_and_double_nothing(spark, scattered, monkeypatch, step, late):
    """``step`` counts the moves; a stop comes just before one, or just after it."""
    before, move, moves = rows(store.read_years(spark, scattered)), store.move, []

    def stopping(*paths):
        moves.append(paths)
        if len(moves) == step + 1 and not late:
            raise InterruptedError
        move(*paths)
        if len(moves) == step + 1:
            raise InterruptedError

    monkeypatch.setattr(store, "move", stopping)
    with pytest.raises(InterruptedError):
        compact_years(spark, scattered)
    monkeypatch.setattr(store, "move", move)
    assert rows(store.read_years(spark, scattered)) == before
    assert store.stored_years(spark, scattered) == set(YEARS)
    compact_years(spark, scattered)
    assert rows(spark.read.parquet(scattered)) == before and len(data_files(spark, scattered)) == 3


def test_stop_while_writing(spark, scattered):
    before = rows(store.read_years(spark, scattered))
    # What a stopped write leaves: some files without the marker of a complete one.
    spark.range(3).write.parquet(f"{scattered}/_swaps/stopped/new/Year=2014/_temporary/0")
    assert rows(store.read_years(spark, scattered)) == before
    compact_years(spark, scattered)
    assert rows(store.read_years(spark, scattered)) == before


def test_only_year_out_of_place(spark, tmp_path):
    path = f"{tmp_path}/one"
    spark.range(5).withColumn("Year", F.lit(2015)).write.partitionBy("Year").parquet(path)
    store.move(spark, f"{path}/Year=2015", f"{path}/_swaps/r/old/Year=2015")
    spark.range(5).write.parquet(f"{path}/_swaps/r/new/Year=2015")
    assert store.read_years(spark, path).count() == 5
    store.write_years(spark.range(2).withColumn("Year", F.lit(2016)), path)
    assert spark.read.parquet(path).count() == 7


def test_files_added_meanwhile_are_kept(spark, scattered, monkeypatch):
    listings, listed = [], data_files

    def growing(session, path):
        listings.append(path)
        return listed(session, path) | ({"new": 1} if len(listings) > 1 else {})

    monkeypatch.setattr("wayfarer.sources.compaction.data_files", growing)
    before = rows(store.read_years(spark, scattered))
    with pytest.raises(RuntimeError):
        compact_years(spark, scattered)
    assert rows(store.read_years(spark, scattered)) == before
