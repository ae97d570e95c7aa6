"""The per-end-day report equals the plain report run on each window by itself."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from compare import diff_rows

from armlift.config import METRICS, ExperimentSpec
from armlift.operators import report
from armlift.plans.inputs import FIFTY_SPLIT_EXPERIMENT, HOME_REGION_EXPERIMENT, STANDARD_EXPERIMENT, fact_table
from armlift.sources import tables

COLUMNS = report.REPORT_COLUMNS


def _window_rows(stability, end_day: dt.date):
    return stability.where(stability.end_day == end_day).select(*COLUMNS).collect()


def _direct_rows(spark, facts, start: dt.date, end: dt.date, base=STANDARD_EXPERIMENT):
    spec = dataclasses.replace(base, start_day=start, end_day=end)
    return report.analyze_experiment(spark, facts, spec).select(*COLUMNS).collect()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_growing_windows_match_direct_reports(spark, request, folder):
    facts = fact_table(spark, request.getfixturevalue(folder))
    spec = STANDARD_EXPERIMENT
    stability = report.report_stability(spark, facts, spec).cache()
    n_days = (spec.end_day - spec.start_day).days + 1
    assert sorted(r.end_day for r in stability.select("end_day").distinct().collect()) == [
        spec.start_day + dt.timedelta(days=i) for i in range(n_days)
    ]
    per_window = len(_direct_rows(spark, facts, spec.start_day, spec.end_day))
    assert stability.count() == n_days * per_window
    for offset in (0, 6, n_days - 1):
        end = spec.start_day + dt.timedelta(days=offset)
        assert diff_rows(_window_rows(stability, end), _direct_rows(spark, facts, spec.start_day, end)) == []
    stability.unpersist()


def test_trailing_windows_match_direct_reports(spark, small_dir):
    facts = fact_table(spark, small_dir)
    spec = STANDARD_EXPERIMENT
    stability = report.report_stability(spark, facts, spec, window_days=7).cache()
    ends = sorted(r.end_day for r in stability.select("end_day").distinct().collect())
    assert ends[0] == spec.start_day + dt.timedelta(days=6) and ends[-1] == spec.end_day
    assert {r.window_days for r in stability.select("window_days").distinct().collect()} == {7}
    for end in (ends[0], ends[len(ends) // 2], ends[-1]):
        start = end - dt.timedelta(days=6)
        assert diff_rows(_window_rows(stability, end), _direct_rows(spark, facts, start, end)) == []
    stability.unpersist()


def test_window_longer_than_request_gives_no_rows(spark, small_dir):
    facts = fact_table(spark, small_dir)
    days = (STANDARD_EXPERIMENT.end_day - STANDARD_EXPERIMENT.start_day).days + 2
    assert report.report_stability(spark, facts, STANDARD_EXPERIMENT, window_days=days).count() == 0


@pytest.mark.parametrize("spec", [HOME_REGION_EXPERIMENT, FIFTY_SPLIT_EXPERIMENT], ids=["home_region", "fifty_splits"])
def test_segment_and_split_count_carry_into_every_window(spark, small_dir, spec):
    facts = fact_table(spark, small_dir)
    stability = report.report_stability(spark, facts, spec).cache()
    for end in (spec.start_day + dt.timedelta(days=3), spec.end_day):
        want = _direct_rows(spark, facts, spec.start_day, end, spec)
        assert diff_rows(_window_rows(stability, end), want) == []
    stability.unpersist()


def _request_spec(row) -> ExperimentSpec:
    return ExperimentSpec(
        test_ids=tuple(row.test_ids),
        control_ids=tuple(row.control_ids),
        start_day=row.start_day,
        end_day=row.end_day,
        num_splits=row.num_splits,
        segment_geo_id=row.segment_geo_id,
    )


def test_every_stored_request_gets_its_own_windows(spark, small_dir):
    facts = fact_table(spark, small_dir)
    requests = tables.scan_requests(spark, small_dir)
    stability = report.request_stability(facts, requests).cache()
    expected_rows = 0
    for row in requests.collect():
        spec = _request_spec(row)
        days = (spec.end_day - spec.start_day).days + 1
        expected_rows += days * 3 * len(set(spec.control_ids)) * len(set(spec.test_ids)) * len(METRICS)
        mine = stability.where(stability.request_id == row.request_id)
        for end in (spec.start_day, spec.end_day):
            got = mine.where(mine.end_day == end).select(*COLUMNS).collect()
            assert diff_rows(got, _direct_rows(spark, facts, spec.start_day, end, spec)) == [], row.request_id
    assert stability.count() == expected_rows
    stability.unpersist()
