"""Interactions, restatements and false alarms against plain counts and single builds."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from armlift.operators import facts, metrics, stats
from armlift.plans import effect_jobs, inputs
from armlift.plans.inputs import STANDARD_BUILD
from armlift.sources import tables

near = lambda v: None if v is None else pytest.approx(v, rel=1e-7, abs=1e-9)


def ratio_and_variance(splits):
    """Of (x, y) per split: the ratio of the sums and its variance by the delta method."""
    if not splits:
        return None, None
    total = sum(y for _, y in splits)
    ratio, n = sum(x for x, _ in splits) / total, len(splits)
    return ratio, n / (n - 1) * sum((x - ratio * y) ** 2 for x, y in splits) / total**2 if n > 1 else None


@pytest.mark.parametrize("tables_name", ["odd", "sf0.001"])
def test_interactions_equal_a_plain_count(spark, data_root, tables_name):
    data_dir = os.path.join(data_root, tables_name)
    cells = defaultdict(lambda: defaultdict(lambda: [0.0, 0]))
    for row in inputs.clean_clicks(spark, data_dir).where("price IS NOT NULL").collect():
        slots = {}
        for token in row.test_buckets.split(";"):
            fields = token.split(",")
            if fields[0].isascii() and fields[0].isdigit():
                slot = fields[2] if len(fields) > 2 else ""
                slots.setdefault(int(fields[0]), int(slot) % 20 if slot.isascii() and slot.isdigit() else None)
        for p, q in product(slots, slots):
            cell = cells[p, q][slots[p]]
            cell[0], cell[1] = cell[0] + row.price * 0.3, cell[1] + 1
    arms = defaultdict(lambda: {"control": [], "test": []})
    for row in tables.scan_registry(spark, data_dir).collect():
        arms[row.experiment_id].setdefault(row.role.strip(" ").lower(), []).append(row.bucket_id)
    expected = {}
    for a, b in product(arms, arms):
        if a < b:
            for key in product(arms[a]["control"], arms[a]["test"], arms[b]["control"], arms[b]["test"]):
                four = {(i, j): list(cells[key[i], key[2 + j]].values()) for i in (0, 1) for j in (0, 1)}
                r, v = ({k: ratio_and_variance(c)[n] for k, c in four.items()} for n in (0, 1))
                first = r[1, 0] - r[0, 0] if None not in (r[1, 0], r[0, 0]) else None
                second = r[1, 1] - r[0, 1] if None not in (r[1, 1], r[0, 1]) else None
                both = second - first if None not in (first, second) else None
                spread = sum(v.values()) if None not in v.values() else 0
                p = math.erfc(abs(both) / math.sqrt(2 * spread)) if both is not None and spread > 0 else None
                expected[key] = sum(y for c in four.values() for _, y in c), near(first), near(second), near(both), near(p)
    found = effect_jobs.interaction_effects(spark, data_dir).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected


@pytest.mark.parametrize("tables_name", ["odd", "sf0.001"])
def test_restated_totals_equal_builds_over_the_rows_that_had_landed(spark, data_root, tables_name):
    data_dir = os.path.join(data_root, tables_name)
    rows = effect_jobs.report_restatement(spark, data_dir).collect()
    requests = tables.scan_requests(spark, data_dir)
    history = defaultdict(dict)
    for row in rows:
        history[row.request_id, row.test_bucket_id][row.lag_days] = row
    ends = {r.request_id: r.end_day for r in requests.collect()}
    buckets = {(r.request_id, b) for r in requests.collect() for b in {*r.test_ids, *r.control_ids} - {None}}
    assert set(history) == buckets and len(rows) == sum(map(len, history.values()))
    totals = ("all_clicks_num", "all_money", "all_orders")
    for lags in history.values():
        ordered = [lags[lag] for lag in sorted(lags)]
        assert ordered[0].lag_days == 0 and [r.settled for r in ordered] == [False] * (len(ordered) - 1) + [True]
        assert all(any(a[t] != b[t] for t in totals) for a, b in zip(ordered, ordered[1:]))
    logs = [
        scan(spark, data_dir) for scan in (tables.scan_cart_events, tables.scan_click_events, tables.scan_order_lines)
    ]
    for moment in (dt.date(2024, 3, 11), dt.date(2024, 3, 19), dt.date(2024, 4, 16), dt.date(2030, 1, 1)):
        landed = [log.where(F.col("arrived_at") < F.lit(f"{moment} 00:00:00").cast("timestamp")) for log in logs]
        built = facts.build_click_facts(*landed, tables.scan_conversion_rates(spark, data_dir), STANDARD_BUILD)
        cubes = metrics.request_cubes(built, requests).groupBy("request_id", "test_bucket_id")
        expected = {tuple(r)[:2]: tuple(r)[2:] for r in cubes.agg(*(F.sum(t) for t in totals)).collect()}
        for key, lags in history.items():
            lag = (moment - ends[key[0]]).days - 1
            if lag >= 0:
                last = lags[max(n for n in lags if n <= lag)]
                assert tuple(last[t] for t in totals) == expected.get(key, (0, 0, 0)), (key, moment)


def test_false_alarms_equal_single_tests_of_each_division(spark, small_dir, monkeypatch):
    monkeypatch.setattr(effect_jobs.calibration.false_alarm_rate, "__defaults__", (5, 0.05))
    found = {(r.test_bucket_id, r.pplevel, r.param): r for r in effect_jobs.false_alarm_rate(spark, small_dir).collect()}
    registry = tables.scan_registry(spark, small_dir).where("lower(trim(role)) = 'control'")
    controls = [r.bucket_id for r in registry.collect()]
    spec = inputs.ExperimentSpec((), tuple(controls), STANDARD_BUILD.start_day, STANDARD_BUILD.end_day, 100)
    cube = metrics.experiment_cube(inputs.fact_table(spark, small_dir), spec)
    samples = metrics.unpivot_metrics(metrics.level_rollup(cube)).where("split_id IS NOT NULL").checkpoint()
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for division in range(1, 6):
        first = [s for s in range(100) if hashlib.md5(f"{division}:{s}".encode()).hexdigest()[0] < "8"]
        # half A of bucket b becomes bucket 2b, half B becomes 2b + 1
        half = F.when(F.col("split_id").isin(first), 0).otherwise(1)
        halved = samples.withColumn("test_bucket_id", F.col("test_bucket_id") * 2 + half)
        rows = [(b, [2 * b], [2 * b + 1]) for b in controls]
        pairs = spark.createDataFrame(rows, "bucket int, test_ids array<int>, control_ids array<int>")
        report = stats.experiment_report(halved.join(pairs.select("bucket"), F.expr("test_bucket_id div 2 = bucket")), stats.comparison_grid(pairs, ("bucket",)), ("bucket",))
        for r in report.collect():
            own = counts[r.bucket, r.pplevel, r.param]
            for place, p in ((0, r.p_value_tt), (1, r.p_value_mw)):
                own[place] += p is not None
                own[2 + place] += p is not None and p < 0.05
    assert found and all(tuple(r)[3:7] == tuple(counts[key]) for key, r in found.items())
    assert set(found) == {(r.test_bucket_id, r.pplevel, r.param) for r in samples.collect()}
    for r in found.values():
        assert r.rate_tt == (r.false_tt / r.tested_tt if r.tested_tt else None)
        assert r.rate_mw == (r.false_mw / r.tested_mw if r.tested_mw else None)
