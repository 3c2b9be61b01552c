"""Year-partitioned stores: partial reruns, pruned reads, merges and appends."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wayfarer.operators import dedup
from wayfarer.plans import inputs, quality, yearly
from wayfarer.sources.store import read_years, write_years


def test_rerun_replaces_only_chosen_years(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    # Made-up stale rows: one for a year the data has and two for years it lacks, one of them chosen.
    stale = spark.createDataFrame([(2012, "ZZ", 1.0), (1999, "ZZ", 2.0), (1998, "ZZ", 3.0)],
                                  "Year int, CustomerState string, AvgDistance double")
    write_years(stale, store)
    out = yearly.report_years_rerun(spark, sf001, years=[2012, 2013, 1998], store=store).collect()
    full = yearly.report_distance_by_customer_state(yearly.cleaned_for(spark, sf001, [2012, 2013]))
    got = {(r.Year, r.CustomerState): r.AvgDistance for r in out}
    want = {(r.Year, r.CustomerState): r.AvgDistance for r in full.collect()}
    want[(1999, "ZZ")], want[(1998, "ZZ")] = 2.0, 3.0
    assert got == want
    again = yearly.report_years_rerun(spark, sf001, years=[2012, 2013], store=store).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def test_read_prunes_partitions(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    yearly.distance_by_customer_state(spark, sf001, store=store)
    df = read_years(spark, store, [2015])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Year" in plan and "2015" in plan
    assert {r.Year for r in df.collect()} == {2015}


def test_multi_year_run_equals_union_of_single_years(spark, sf001):
    all_years = yearly.report_nights_counts(yearly.cleaned_for(spark, sf001))
    one = None
    for y in [r.Year for r in all_years.select("Year").distinct().collect()]:
        part = yearly.report_nights_counts(yearly.cleaned_for(spark, sf001, [y]))
        one = part if one is None else one.unionByName(part)
    assert sorted(map(tuple, all_years.collect())) == sorted(map(tuple, one.collect()))


def test_upsert_order_and_rerun_independent(spark, sf001):
    raw = inputs.reservations(spark, sf001)
    files = sorted(r[0] for r in raw.select("SourceFile").distinct().collect())
    at_once = dedup.latest_per_id(raw)
    step = None
    for f in files:
        part = raw.where(F.col("SourceFile") == f)
        step = dedup.latest_per_id(part) if step is None else dedup.upsert(step, part)
    twice = dedup.upsert(at_once, raw)
    key = ["HistoricalReservationID", "SourceFile"]
    a = sorted(map(tuple, at_once.select(*key).collect()))
    assert a == sorted(map(tuple, step.select(*key).collect()))
    assert a == sorted(map(tuple, twice.select(*key).collect()))
    assert at_once.count() == raw.select("HistoricalReservationID").distinct().count()


def test_versioned_upsert_store(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")
    first = quality.upsert_reservations(spark, sf001, store=root)
    second = quality.upsert_reservations(spark, sf001, store=root)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert sorted(os.listdir(root)) == ["v=1", "v=2"]


def test_append_same_file_twice_is_one_load(spark, sf001):
    store = tempfile.mkdtemp(prefix="cleaned-")
    once = yearly.append_new_year(spark, sf001, store=None)
    raw = inputs.reservations(spark, sf001)
    latest = raw.agg(F.max("SourceFile")).first()[0]
    yearly.clean_reservations(spark, sf001, store=store)
    twice = yearly.append_export(spark, raw.where(F.col("SourceFile") == latest),
                                 inputs.centroids(spark, sf001), store)
    assert once.count() == twice.count() == yearly.cleaned_for(spark, sf001).count()


def test_analyses_can_read_a_stored_cleaned_table(spark, sf001):
    from wayfarer.plans import analyses
    store = tempfile.mkdtemp(prefix="cleaned-")
    yearly.clean_reservations(spark, sf001, store=store)
    def key(t):
        return tuple((x is None, str(x)) for x in t[:3])

    direct = sorted(map(tuple, analyses.state_od_flows(spark, sf001).collect()), key=key)
    inputs.use_cleaned_store(spark, sf001, store)
    try:
        assert inputs.cleaned_store(spark, sf001 + "-other") is None
        report = yearly.report_distance_by_customer_state(yearly.cleaned_for(spark, sf001, [2014]))
        assert "ArrowEvalPython" not in report._jdf.queryExecution().executedPlan().toString()
        assert {r.Year for r in report.collect()} == {2014}
        stored = analyses.state_od_flows(spark, sf001)
        assert "ArrowEvalPython" not in stored._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, stored.collect()), key=key)
    finally:
        inputs.use_cleaned_store(spark, sf001, None)
    assert [g[:4] for g in got] == [d[:4] for d in direct]
    for g, d in zip(got, direct):
        assert (g[4] is None and d[4] is None) or abs(g[4] - d[4]) < 1e-9


def test_cleaned_store_without_all_years_is_refused(spark, sf001):
    store = tempfile.mkdtemp(prefix="cleaned-")
    yearly.clean_reservations(spark, sf001, years=[2014], store=store)
    with pytest.raises(ValueError, match="lacks the years"):
        inputs.use_cleaned_store(spark, sf001, store)
    assert inputs.cleaned_store(spark, sf001) is None


def test_report_for_a_year_without_exports_is_empty(spark, sf001):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "new")
    out = yearly.distance_by_customer_state(spark, sf001, years=[1990], store=store)
    assert out.columns == ["Year", "CustomerState", "AvgDistance"] and out.count() == 0


def test_clean_with_quarantine_accounts_for_every_line(spark, sf001):
    base = tempfile.mkdtemp(prefix="clean-")
    kept = yearly.clean_reservations(spark, sf001, store=os.path.join(base, "cleaned"),
                                     quarantine=os.path.join(base, "rejected"))
    dropped = spark.read.parquet(os.path.join(base, "rejected"))
    assert kept.count() + dropped.count() == inputs.reservations(spark, sf001).count()


def test_one_pass_reports_equal_separate_reports(spark, sf001):
    from wayfarer.operators import reports

    root = tempfile.mkdtemp(prefix="reports-")
    summary = {(r.report, r.Year): r.rows for r in yearly.all_yearly_reports(spark, sf001, root=root).collect()}
    c = yearly.cleaned_for(spark, sf001)
    for name, report in yearly.YEARLY_REPORTS.items():
        want = report(c)
        got = read_years(spark, os.path.join(root, name))
        assert got.columns == want.columns, name

        def key(t):
            return tuple((x is None, str(x)) for x in t)

        g = sorted(map(tuple, got.collect()), key=key)
        w = sorted(map(tuple, want.collect()), key=key)
        assert len(g) == len(w), name
        for a, b in zip(g, w):
            for x, y in zip(a, b):
                assert (x is None and y is None) or x == y or abs(x - y) <= 1e-9 * max(1, abs(y)), name
        assert sum(v for (n, _), v in summary.items() if n == name) == len(w)
    assert set(reports.YEARLY_GROUPINGS) == set(yearly.YEARLY_REPORTS)


def test_rebalanced_write_has_few_files_per_year(spark, sf001):
    store = tempfile.mkdtemp(prefix="cleaned-")
    plain = yearly.clean_reservations(spark, sf001, store=store, rebalance=True)
    for year_dir in os.listdir(store):
        if year_dir.startswith("Year="):
            files = [f for f in os.listdir(os.path.join(store, year_dir)) if f.endswith(".parquet")]
            assert 1 <= len(files) <= 2
    assert plain.count() == yearly.cleaned_for(spark, sf001).count()


def test_all_reports_for_chosen_years_touch_only_those_years(spark, sf001):
    root = tempfile.mkdtemp(prefix="reports-")
    yearly.all_yearly_reports(spark, sf001, years=[2014], root=root)
    first = read_years(spark, os.path.join(root, "nights_counts")).collect()
    assert {r.Year for r in first} == {2014}
    yearly.all_yearly_reports(spark, sf001, years=[2016], root=root)
    second = read_years(spark, os.path.join(root, "nights_counts")).collect()
    assert {r.Year for r in second} == {2014, 2016}
    assert sorted(map(tuple, [r for r in second if r.Year == 2014])) == sorted(map(tuple, first))


def test_covered_years_without_rows_are_emptied(spark, tmp_path):
    from wayfarer.sources.store import read_years, write_years

    path = str(tmp_path / "store")
    rows = spark.createDataFrame([(2015, "a"), (2016, "b"), (2017, "c")], "Year int, v string")
    write_years(rows, path, years=[2015, 2016, 2017])
    write_years(rows.where("Year = 2016"), path, years=[2015, 2016])
    assert sorted(r.v for r in read_years(spark, path).collect()) == ["b", "c"]
    empty = str(tmp_path / "empty")
    write_years(rows.where("false"), empty, years=[2015])
    assert read_years(spark, empty).columns == ["Year", "v"] and read_years(spark, empty).count() == 0
