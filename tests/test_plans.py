"""Physical plan shape: broadcast lookups, partial aggregation, pushed filters."""

from __future__ import annotations

from wayfarer.operators import profiling, reports, trends
from wayfarer.plans import analyses, inputs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_geocoding_is_a_broadcast_join_and_scan_is_pruned(spark, sf001):
    c = inputs.cleaned(spark, sf001)
    p = plan_of(reports.distance_by(c, "CustomerState"))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "partial_avg" in p
    # Only the columns the report needs are read from the export table.
    assert "ReadSchema: struct<OrderNumber:string,FacilityID:string" in p
    assert "Tent" not in p.split("ReadSchema")[1].split("\n")[0]


def test_reports_without_distance_skip_the_geodesic(spark, sf001):
    p = plan_of(reports.nights_counts(inputs.cleaned(spark, sf001)))
    assert "ArrowEvalPython" not in p


def test_top_k_uses_partial_group_limit(spark, sf001):
    p = plan_of(trends.top_origin_zips(inputs.cleaned(spark, sf001)))
    assert "WindowGroupLimit" in p
    p = plan_of(profiling.preview(inputs.reservations(spark, sf001)))
    assert "WindowGroupLimit" in p


def test_dimension_joins_are_broadcast(spark, sf001):
    p = plan_of(analyses.stay_by_facility_type(spark, sf001))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
