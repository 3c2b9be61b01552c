"""The command-line runner finds every job and writes its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from wayfarer import cli


def test_every_folder_job_is_runnable_by_name():
    names = set(cli.jobs())
    assert {"clean_reservations", "distance_by_customer_state", "welch_cohort_test",
            "null_profile", "trip_chaining"} <= names
    assert "run_report" not in names  # needs a report function, not runnable by name


def test_cli_writes_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert cli.main(["nights_histogram_all_years", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_options_a_job_does_not_take_are_refused(sf001):
    with pytest.raises(SystemExit):
        cli.main(["distance_histogram", sf001, "--years", "2017"])
