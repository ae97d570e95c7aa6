"""Approximate jobs stay within their stated error of the exact answers computed by DuckDB."""

from __future__ import annotations

import bisect
import os

from compare import duckdb_connection

from armlift.plans import monitoring_jobs
from armlift.plans.fact_jobs import BUILD_CLICK_FACTS_SQL, CLEAN_CLICK_EVENTS_SQL
from armlift.plans.inputs import digits_int_sql

_BUCKET_PRICES_SQL = CLEAN_CLICK_EVENTS_SQL.replace(
    "SELECT * FROM clean_click_events",
    f"""SELECT DISTINCT event_id, price, {digits_int_sql("split_part(token, ',', 1)")} AS bucket
FROM (SELECT event_id, price, unnest(string_split(test_buckets, ';')) AS token FROM clean_click_events)
WHERE price IS NOT NULL""",
)


def test_price_quantiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = duckdb_connection(data_dir).execute(_BUCKET_PRICES_SQL).fetchall()
    prices: dict[int, list[int]] = {}
    for _, price, bucket in rows:
        if bucket is not None:
            prices.setdefault(bucket, []).append(price)
    got = {r.test_bucket_id: r for r in monitoring_jobs.approx_price_quantiles(spark, data_dir).collect()}
    assert set(got) == set(prices)
    for bucket, values in prices.items():
        values.sort()
        n = len(values)
        row = got[bucket]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est)
            assert hi > lo, f"estimate {est} is not a price of bucket {bucket}"
            # Ranks held by the estimate are lo + 1 .. hi; one of them must lie within 0.01 n of q n,
            # or within one rank where 0.01 n is below one and no rank can be that close.
            slack = max(1.0, 0.01 * n)
            assert lo + 1 - slack <= q * n <= hi + slack


def test_distinct_impressions_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact_sql = BUILD_CLICK_FACTS_SQL.replace(
        "SELECT * FROM facts",
        f"""SELECT day, bucket, count(DISTINCT show_uid) AS n
FROM (SELECT day, show_uid, {digits_int_sql("test_bucket_id")} AS bucket FROM facts)
WHERE bucket IS NOT NULL GROUP BY day, bucket""",
    )
    exact = {(d, b): n for d, b, n in duckdb_connection(data_dir).execute(exact_sql).fetchall()}
    got = {(r.day, r.test_bucket_id): r.impressions for r in monitoring_jobs.approx_distinct_impressions(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n
