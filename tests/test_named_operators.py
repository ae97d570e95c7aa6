"""Small operators of the analysis on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from armlift.config import ExperimentSpec
from armlift.operators import metrics, report

DAY = dt.date(2024, 3, 5)


def _facts(spark):
    # Made-up fact rows: a leading-zero bucket, a non-numeric bucket, a short token and another region.
    rows = [
        ("u1", "cpc", DAY, 7, 213, "55410", "3", True),
        ("u2", "cpc", DAY, 7, 2, "055410", "23", True),
        ("u3", "cpa", DAY, 7, 213, "junk", "4", True),
        ("u4", "cpa", DAY, 7, 213, "55411", None, True),
        ("u5", "cpc", DAY, 999, 213, "55411", "5", False),
    ]
    cols = ["show_uid", "click_type", "day", "pp", "geo_id", "test_bucket_id", "test_bucket_split_id", "pp_market"]
    return spark.createDataFrame(rows, cols)


def test_request_filters_and_splits(spark):
    spec = ExperimentSpec(test_ids=(55411,), control_ids=(55410,), start_day=DAY, end_day=DAY, num_splits=20)
    got = sorted(
        (r.show_uid, r.test_bucket_id, r.split_id)
        for r in metrics.filter_experiment_facts(_facts(spark), spec).collect()
    )
    assert got == [("u1", 55410, 3), ("u2", 55410, 3), ("u4", 55411, None)]
    home = ExperimentSpec(test_ids=(55411,), control_ids=(55410,), start_day=DAY, end_day=DAY, segment_geo_id=213)
    assert sorted(r.show_uid for r in metrics.filter_experiment_facts(_facts(spark), home).collect()) == ["u1", "u4"]


def test_arm_sample_and_level_filter(spark):
    samples = spark.createDataFrame(
        [("pp_do", 1, "m", 0, 1.0), ("pp_do", 1, "n", 0, 2.0), ("pp_do", 2, "m", 0, 3.0)],
        ["pplevel", "test_bucket_id", "param", "split_id", "value"],
    )
    assert [r.value for r in metrics.arm_sample(samples, 1, "m").collect()] == [1.0]
    cube = spark.createDataFrame([(True,), (False,), (None,)], ["pp_km"])
    assert metrics.level_filter(cube, "pp_km").count() == 1


def test_normalize_types_and_stack(spark):
    raw = spark.createDataFrame([("055410", "3", "true", "12")], ["test_bucket_id", "split_id", "pp_do", "all_clicks_num"])
    typed = metrics.normalize_types(raw)
    assert dict(typed.dtypes) == {"test_bucket_id": "int", "split_id": "bigint", "pp_do": "boolean", "all_clicks_num": "bigint"}
    row = typed.collect()[0]
    assert (row.test_bucket_id, row.split_id, row.pp_do, row.all_clicks_num) == (55410, 3, True, 12)
    a = spark.range(2).select(F.col("id").alias("x"), F.lit("a").alias("y"))
    b = spark.range(1).select(F.lit("b").alias("y"), F.col("id").alias("x"))
    assert report.stack_results(a, b).count() == 3


def test_cube_invariants_name_each_broken_law(spark):
    from armlift.config import METRICS
    from armlift.operators import quality

    # Made-up cube cells, each breaking the law named beside it (the first keeps every law).
    def cell(split, do, km, market, cpc, cpa, all_, orders=1, billed=1):
        metrics_row = dict.fromkeys(METRICS, 0)
        metrics_row.update(
            cpc_clicks_num=cpc, cpa_clicks_num=cpa, all_clicks_num=all_, cpa_orders_num=orders, cpa_order_is_billed_num=billed
        )
        return (55410, split, do, km, market, *[metrics_row[m] for m in METRICS])

    rows = [
        cell(0, False, True, True, 2, 1, 3),
        cell(1, False, False, True, 2, 1, 4),  # clicks_sum
        cell(2, False, False, True, 2, 1, 3, orders=1, billed=2),  # billed_over_orders
        cell(3, True, False, True, 2, 1, 3),  # nested_flags
        cell(4, False, False, False, 2, 1, 3),  # not_market
        cell(5, False, False, True, -1, 1, 0),  # negative_count and empty_cell
    ]
    cube = spark.createDataFrame(rows, ["test_bucket_id", "split_id", "pp_do", "pp_km", "pp_market", *METRICS])
    got = sorted((r.split_id, r.law) for r in quality.cube_invariant_violations(cube).collect())
    assert got == [
        (1, "clicks_sum"),
        (2, "billed_over_orders"),
        (3, "nested_flags"),
        (4, "not_market"),
        (5, "empty_cell"),
        (5, "negative_count"),
    ]
