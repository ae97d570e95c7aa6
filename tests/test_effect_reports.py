"""Intervals, detectable effects, price quantiles, credited orders and offer reach, against plain versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from armlift.config import LEVEL_NAMES, METRICS
from armlift.functions.distributions import detectable_shift
from armlift.operators import event_counts, metrics, slot_reports, stats
from armlift.plans import effect_jobs, event_jobs, inputs
from armlift.plans.inputs import STANDARD_BUILD
from armlift.sources import tables

near = lambda v: None if v is None else pytest.approx(v, rel=1e-6, abs=1e-9)
DAY = dt.timedelta(1)


def pairs_of(requests):
    for r in requests:
        for control in dict.fromkeys(i for i in r.control_ids if i is not None):
            for test in dict.fromkeys(i for i in r.test_ids if i is not None):
                yield r, control, test


@pytest.fixture(scope="module")
def slots(spark, small_dir):
    """Totals per (request, day, level, bucket, metric) and slot, summed row by row in Python."""
    facts, requests = inputs.fact_table(spark, small_dir), tables.scan_requests(spark, small_dir)
    rows = metrics.tag_requests(facts, requests.withColumn("num_splits", F.lit(100))).where("split_id IS NOT NULL")
    cells = rows.groupBy("request_id", "day", "test_bucket_id", "split_id", *LEVEL_NAMES).agg(*metrics.cube_metric_columns())
    found = defaultdict(lambda: np.zeros(100))
    for r in cells.collect():
        for level in LEVEL_NAMES:
            if r[level]:
                for m in METRICS:
                    found[r.request_id, r.day, level, r.test_bucket_id, m][r.split_id] += float(r[m] or 0)
    return found, requests.collect()


def up_to(found, request, day, level, bucket, metric):
    days = (request.start_day + i * DAY for i in range((day - request.start_day).days + 1))
    own = [found[key] for d in days if (key := (request.request_id, d, level, bucket, metric)) in found]
    return sum(own, np.zeros(100)) if own else None


def test_lift_intervals_equal_resampling_by_hand(spark, small_dir, slots, monkeypatch):
    monkeypatch.setattr(slot_reports.lift_intervals, "__defaults__", (40,))
    found = {tuple(r)[:5]: r for r in effect_jobs.lift_intervals(spark, small_dir).collect()}
    drawn = lambda bucket: [
        [int(hashlib.md5(f"{bucket}:{r}:{i}".encode()).hexdigest()[:8], 16) % 100 for i in range(1, 101)]
        for r in range(1, 41)
    ]
    count = 0
    for request, control, test in pairs_of(slots[1]):
        draws = drawn(control), drawn(test)
        for level in LEVEL_NAMES:
            for m in METRICS:
                count += 1
                c, t = (up_to(slots[0], request, request.end_day, level, b, m) for b in (control, test))
                row = found[request.request_id, level, control, test, m]
                if c is None or t is None:
                    assert (row.lift, row.ci_low, row.ci_high, row.replicates) == (None, None, None, 0)
                    continue
                assert row.lift == near(t.sum() / c.sum() - 1 if c.sum() > 0 else None)
                lifts = [t[b].sum() / c[a].sum() - 1 for a, b in zip(*draws) if c[a].sum() > 0]
                ends = np.quantile(lifts, [0.025, 0.975]).tolist() if lifts else [None, None]
                assert (row.replicates, row.ci_low, row.ci_high) == (len(lifts), *map(near, ends))
    assert count == len(found)


def test_sequential_report_follows_from_the_slots(spark, small_dir, slots):
    rows = effect_jobs.sequential_report(spark, small_dir).collect()
    found = {(r.request_id, r.day, *tuple(r)[2:6]): r for r in rows}
    expected = 0
    for request, control, test in pairs_of(slots[1]):
        first, last = max(request.start_day, STANDARD_BUILD.start_day), min(request.end_day, STANDARD_BUILD.end_day)
        for level in LEVEL_NAMES:
            for m in METRICS:
                least = None
                for day in (first + i * DAY for i in range((last - first).days + 1)):
                    expected += 1
                    row = found[request.request_id, day, level, control, test, m]
                    c, t = (up_to(slots[0], request, day, level, b, m) for b in (control, test))
                    lift = low = high = None
                    if c is not None and t is not None and c.mean() > 0 and t.mean() > 0:
                        v = sum(x.var(ddof=1) / (100 * x.mean() ** 2) for x in (c, t))
                        effect, prior = math.log(t.mean() / c.mean()), 0.05**2
                        log_ratio = math.log(v / (v + prior)) / 2 + prior * effect**2 / (2 * v * (v + prior))
                        w = math.sqrt(v * (v + prior) / prior * math.log((v + prior) / (0.0025 * v)))
                        lift, low, high = (np.exp(x) - 1 for x in (effect, effect - w, effect + w))
                        least = min(1 if least is None else least, math.exp(-log_ratio), 1)
                    assert (row.lift, row.ci_low, row.ci_high, row.p_value) == tuple(map(near, (lift, low, high, least)))
                    assert row.significant == (None if least is None else least < 0.05)
    assert expected == len(rows)


def test_equal_buckets_rarely_alarm_and_intervals_hold_the_true_lift(spark):
    # made-up traffic of 120 pairs of equal buckets: 14 days, 100 slots, prices that vary much
    pairs, days = 120, 14
    row = spark.range(pairs * 2 * days * 100, numPartitions=8)
    facts = row.select(
        F.expr(f"date_add(DATE '2024-03-04', CAST(id % {days} AS INT))").alias("day"),
        F.expr(f"CAST(id div {days} % 100 AS STRING)").alias("test_bucket_split_id"),
        F.expr(f"CAST(id div {days * 100} AS INT)").alias("bucket_id"),
        (F.exp(F.randn(3)) * 100).cast("decimal(20,2)").alias("click_price_rub"),
        F.lit("cpc").alias("click_type"),
        F.lit(1).alias("geo_id"),
        *(F.lit(None).cast("decimal(18,2)").alias(c) for c in event_counts.ORDER_MEASURES),
        *(F.lit(level == "pp_market").alias(level) for level in LEVEL_NAMES),
    )
    requests = spark.range(pairs).selectExpr(
        "CAST(id AS INT) AS request_id", "array(CAST(2 * id AS INT)) AS test_ids", "array(CAST(2 * id + 1 AS INT)) AS control_ids",
        "DATE '2024-03-04' AS start_day", f"date_add(DATE '2024-03-04', {days - 1}) AS end_day", "20 AS num_splits",
        "CAST(NULL AS INT) AS segment_geo_id",
    )
    price = "pplevel = 'pp_market' AND param = 'cpc_clicks_price'"
    read = slot_reports.sequential_report(facts, requests, dt.date(2024, 3, 4), dt.date(2024, 4, 14)).where(price)
    alarms = read.where("significant").select("request_id").distinct().count()
    assert read.count() == pairs * days and alarms <= 0.05 * pairs + 3
    held = slot_reports.lift_intervals(facts, requests, 200).where(price).where("0 BETWEEN ci_low AND ci_high").count()
    assert 0.88 * pairs <= held < pairs


def test_detectable_shift_gives_the_requested_power():
    assert detectable_shift(8.0) == pytest.approx(3.2009, abs=5e-5)
    assert detectable_shift(1e6) == pytest.approx(1.959964 + 0.841621, abs=1e-4)
    rng = np.random.default_rng(2)
    for df, limit in ((1.0, 12.7062), (4.0, 2.776445), (30.0, 2.042272)):
        t = (rng.standard_normal(400_000) + detectable_shift(df)) / np.sqrt(rng.chisquare(df, 400_000) / df)
        assert (abs(t) > limit).mean() == pytest.approx(0.8, abs=0.004)


def test_detectable_effects_belong_to_the_reported_tests(spark):
    rows = [(0, "pp_do", b, s, "x", v) for b, start in ((1, 1), (2, 6)) for s, v in enumerate(range(start, start + 5))]
    samples = spark.createDataFrame(rows, "request_id int, pplevel string, test_bucket_id int, split_id int, param string, value int")
    samples = samples.withColumn("value", F.col("value").cast("decimal(20,2)"))
    pairs = spark.createDataFrame([(0, [2, 1, 9], [1, 2])], "request_id int, test_ids array<int>, control_ids array<int>")
    grid = stats.comparison_grid(pairs, levels=("pp_do",), metrics=("x",))
    found = {(r.test_id, r.control_id): r for r in stats.detectable_effects(samples, grid, ("request_id",)).collect()}
    row = found[2, 1]
    assert (row.std_error, row.df, row.smallest_effect, row.smallest_lift) == (1.0, near(8.0), *(pytest.approx(v, abs=5e-5) for v in (3.2009, 1.0670)))
    assert found[1, 2].smallest_effect == near(row.smallest_effect)
    assert found[9, 1].smallest_effect is None and len(found) == 6


@pytest.mark.parametrize("tables_name", ["odd", "sf0.001"])
def test_price_quantiles_equal_sorted_prices(spark, data_root, tables_name):
    data_dir = os.path.join(data_root, tables_name)
    requests = tables.scan_requests(spark, data_dir)
    clicks = inputs.clean_clicks(spark, data_dir).withColumn("click_type", F.lit("cpc")).where("price IS NOT NULL")
    prices = defaultdict(list)
    for r in metrics.tag_requests(event_counts.event_rows(clicks, STANDARD_BUILD), requests).collect():
        prices[r.request_id, r.test_bucket_id].append((r.price, r.split_id))

    def arm(rows, percent):
        if not rows:
            return None, None, None
        ordered, n = sorted(p for p, _ in rows), len(rows)
        at = lambda place: next((p for i, p in enumerate(ordered) if i + 1 >= place), ordered[-1])
        quantile, splits = at(percent * n / 100), defaultdict(lambda: [0, 0])
        for price, split in rows:
            splits[split][0] += price <= quantile
            splits[split][1] += 1
        if len(splits) < 2:
            return quantile, None, None
        ratio, k = sum(x for x, _ in splits.values()) / n, len(splits)
        error = math.sqrt(k / (k - 1) * sum((x - ratio * y) ** 2 for x, y in splits.values())) / n
        return quantile, *(at((percent / 100 + sign * 1.959964 * error) * n) for sign in (-1, 1))

    found = {tuple(r)[:4]: tuple(r)[4:] for r in effect_jobs.price_quantile_effects(spark, data_dir).collect()}
    expected = {}
    for request, control, test in pairs_of(requests.collect()):
        for percent in (50, 90, 99):
            (c, lc, uc), (t, lt, ut) = (arm(prices[request.request_id, b], percent) for b in (control, test))
            difference = None if None in (c, t) else t - c
            ends = (None, None)
            if None not in (lc, lt):
                ends = difference - math.hypot(t - lt, uc - c), difference + math.hypot(ut - t, c - lc)
            expected[request.request_id, control, test, percent] = (c, t, difference, *map(near, ends))
    assert found == expected


def test_order_lines_are_credited_to_the_latest_earlier_event(spark):
    day = lambda n: dt.date(2024, 3, 4) + n * DAY
    rng = np.random.default_rng(4)
    # one impression holds a third of all rows
    uid = lambda: "common" if rng.random() < 0.33 else f"u{rng.integers(40)}"
    carts = [(i, uid(), day(int(rng.integers(20)))) for i in range(300)]
    lines = [(i // 2, i % 2, uid(), day(int(rng.integers(-2, 25)))) for i in range(400)]
    frame = spark.createDataFrame(carts, "event_id long, show_uid string, day date")
    orders = spark.createDataFrame(lines + lines[:50], "order_id long, line_no int, show_uid string, creation_day date")
    found = {(r.order_id, r.line_no): r.event_id for r in event_counts.credit_order_lines(frame, orders).collect()}
    for order, line, show, created in lines:
        earlier = [(d, e) for e, u, d in carts if u == show and d <= created]
        assert found[order, line] == (max(earlier)[1] if earlier else None)
    assert len(found) == len(lines)


def test_credited_report_counts_each_line_once_per_bucket(spark, odd_dir):
    events = {}
    for r in inputs.clean_carts(spark, odd_dir).select("event_id", "day", "pp", "geo_id", event_counts.first_memberships().alias("m")).collect():
        events[r.event_id] = r
    report = {tuple(r)[:5]: r for r in event_jobs.credited_order_report(spark, odd_dir).collect()}
    lines = event_jobs.credited_order_lines(spark, odd_dir)
    assert lines.count() == inputs.valid_orders(spark, odd_dir).select("order_id", "line_no").distinct().count()
    request = tables.scan_requests(spark, odd_dir).where("segment_geo_id IS NULL AND num_splits = 20").orderBy("request_id").first()
    bucket, splits = request.test_ids[0], defaultdict(float)
    clicks = inputs.clean_clicks(spark, odd_dir).withColumn("click_type", F.lit("cpc"))
    carts = inputs.clean_carts(spark, odd_dir).withColumn("click_type", F.lit("cpa"))
    both = event_counts.clean_events(carts, clicks)
    rows = metrics.tag_requests(event_counts.event_rows(both, STANDARD_BUILD), tables.scan_requests(spark, odd_dir))
    for r in rows.where((F.col("request_id") == request.request_id) & (F.col("test_bucket_id") == bucket)).collect():
        splits[r.split_id] += 0
    market = STANDARD_BUILD.levels["pp_market"]
    for r in lines.where("event_id IS NOT NULL").collect():
        event = events[r.event_id]
        slot = next((m.slot_text for m in event.m if m.bucket == bucket), "none")
        if slot != "none" and event.pp in market and request.start_day <= event.day <= request.end_day:
            splits[int(slot) % 20 if slot and slot.isascii() and slot.isdigit() else None] += 1
    row = report[request.request_id, "pp_market", request.control_ids[0], bucket, "cpa_orders_num"]
    assert row.test_mean == pytest.approx(statistics.fmean(splits.values()), abs=0.0051)


def test_offer_reach_is_close_to_exact_counts(spark, medium_dir):
    found = {tuple(r)[:5]: r.offers for r in effect_jobs.offer_reach(spark, medium_dir).collect()}
    offers = defaultdict(set)
    for r in inputs.clean_clicks(spark, medium_dir).where("ware_md5 IS NOT NULL").collect():
        tokens = {t.split(",")[0] for t in r.test_buckets.split(";")}
        for bucket in {int(t) for t in tokens if t.isascii() and t.isdigit() and int(t) < 2**31}:
            for window in (1, 7, 28):
                for last in (r.day + i * DAY for i in range(window)):
                    if last <= STANDARD_BUILD.end_day:
                        offers[bucket, False, r.geo_id, last, window].add(r.ware_md5)
                        offers[bucket, True, None, last, window].add(r.ware_md5)
    assert set(found) == set(offers)
    assert all(abs(found[key] - len(own)) <= 0.05 * len(own) for key, own in offers.items())


@pytest.mark.parametrize("tables_name", ["odd", "sf0.01"])
def test_joint_effects_equal_a_fit_of_single_clicks(spark, data_root, tables_name):
    data_dir = os.path.join(data_root, tables_name)
    buckets = sorted(r.bucket_id for r in tables.scan_registry(spark, data_dir).collect())
    rows = inputs.clean_clicks(spark, data_dir).where("price IS NOT NULL").select("price", "test_buckets").collect()
    named = [{int(t) for x in r.test_buckets.split(";") if (t := x.split(",")[0]).isascii() and t.isdigit()} for r in rows]
    x = np.array([[1.0, *(b in own for b in buckets)] for own in named])
    y = np.array([r.price * 0.3 for r in rows])
    inverse = np.linalg.pinv(x.T @ x)
    fit = inverse @ x.T @ y
    middle = (x * ((y - x @ fit) ** 2)[:, None]).T @ x
    covariance, span = inverse @ middle @ inverse, inverse @ (x.T @ x)
    found = effect_jobs.joint_effects(spark, data_dir).collect()
    assert len(found) == 14 and any(r.effect is not None for r in found)
    for r in found:
        c, t = buckets.index(r.control_id) + 1, buckets.index(r.test_id) + 1
        assert (r.control_events, r.test_events) == (x[:, c].sum(), x[:, t].sum())
        if r.control_events and r.test_events:
            assert r.raw_difference == near(y[x[:, t] == 1].mean() - y[x[:, c] == 1].mean())
        contrast = np.zeros(len(buckets) + 1)
        contrast[[c, t]] = -1, 1
        if np.abs(contrast @ span - contrast).max() > 1e-6:
            assert (r.effect, r.std_error, r.p_value) == (None, None, None)
            continue
        error = math.sqrt(contrast @ covariance @ contrast)
        assert (r.effect, r.std_error) == (near(contrast @ fit), near(error))
        assert r.p_value == near(math.erfc(abs(r.effect) / error / math.sqrt(2)))


@pytest.mark.parametrize("tables_name", ["odd", "sf0.001"])
def test_price_drivers_add_up_to_the_difference_of_the_means(spark, data_root, tables_name):
    data_dir = os.path.join(data_root, tables_name)
    requests = tables.scan_requests(spark, data_dir)
    clicks = inputs.clean_clicks(spark, data_dir).withColumn("click_type", F.lit("cpc")).where("price IS NOT NULL")
    prices = defaultdict(lambda: defaultdict(list))
    for r in metrics.tag_requests(event_counts.event_rows(clicks, STANDARD_BUILD), requests).collect():
        prices[r.request_id, r.test_bucket_id][r.hid].append(r.price * 0.3)
    found = {tuple(r)[:4]: r for r in effect_jobs.price_drivers(spark, data_dir).collect()}
    count = 0
    for request, control, test in pairs_of(requests.collect()):
        c, t = prices[request.request_id, control], prices[request.request_id, test]
        if not c or not t:
            continue
        own = [found[request.request_id, control, test, hid] for hid in {*c, *t}]
        count += len(own)
        for r in own:
            assert (r.control_clicks, r.test_clicks) == (len(c.get(r.hid, ())), len(t.get(r.hid, ())))
            if r.control_clicks and r.test_clicks:
                shares = r.control_clicks / sum(map(len, c.values())) + r.test_clicks / sum(map(len, t.values()))
                assert r.price_effect == near((statistics.fmean(t[r.hid]) - statistics.fmean(c[r.hid])) * shares / 2)
            else:
                assert r.price_effect == near(0.0)
        means = [statistics.fmean(p for rows in side.values() for p in rows) for side in (c, t)]
        assert sum(r.mix_effect + r.price_effect for r in own) == near(means[1] - means[0])
    assert count == len(found)
