"""Values of the experiment reports, worked out by hand or from their own samples."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from armlift.operators import event_counts, report, stats
from armlift.plans import event_jobs, experiment_jobs, inputs
from armlift.sources import tables


def _report(spark, test, control):
    rows = [
        Row(request_id=0, pplevel="pp_do", test_bucket_id=bucket, param="m", split_id=i, value=value)
        for bucket, values in ((1, test), (2, control))
        for i, value in enumerate(values)
    ]
    schema = "request_id int, pplevel string, test_bucket_id int, param string, split_id int, value double"
    samples = spark.createDataFrame(rows, schema).withColumn("value", F.col("value").cast("decimal(20,4)"))
    requests = spark.createDataFrame([Row(request_id=0, test_ids=[1], control_ids=[2])])
    grid = stats.comparison_grid(requests, ("request_id",), levels=("pp_do",), metrics=("m",))
    return stats.experiment_report(samples, grid, ("request_id",)).first()


@pytest.mark.parametrize(
    "test,control,means",
    [
        ([2.0, 3.0], [1.0, 1.0], (1.0, 2.5, 1.5, 1.5)),
        # 0.125 and 2.375 lie halfway between two hundredths and go to the even one
        ([2.375, 2.375], [0.125, 0.125], (0.12, 2.38, 2.25, 18.0)),
        ([2.0, 3.0], [0.0, 0.0], (0.0, 2.5, 2.5, None)),
        ([2.0, None], [1.0, 2.0], (1.5, None, None, None)),
        ([2.0, 4.0], [], (None, 3.0, None, None)),
    ],
)
def test_means_difference_and_lift(spark, test, control, means):
    row = _report(spark, test, control)
    assert (row.control_mean, row.test_mean, row.delta, row.rate) == means


def test_significance_uses_the_rounded_p_value(spark):
    rows = spark.createDataFrame([(0.0494,), (0.0496,), (None,)], "p double")
    assert [r[0] for r in rows.select(stats.significance_flag(F.col("p"))).collect()] == [True, False, None]


def test_report_follows_from_its_samples(spark, small_dir):
    samples = {}
    for r in experiment_jobs.unpivot_metrics(spark, small_dir).collect():
        samples.setdefault((r.pplevel, r.test_bucket_id, r.param), []).append(r.value)

    def mean(*key):
        values = samples.get(key, [None])
        return None if None in values else float(statistics.fmean(values))

    rows = experiment_jobs.analyze_experiment(spark, small_dir).collect()
    assert len(rows) == 120
    for r in rows:
        test, control = mean(r.pplevel, r.test_id, r.param), mean(r.pplevel, r.control_id, r.param)
        near = lambda x, digits: None if x is None else pytest.approx(x, abs=0.51 * 10**-digits)
        assert (r.test_mean, r.control_mean) == (near(test, 2), near(control, 2))
        assert r.delta == near(None if None in (test, control) else test - control, 2)
        assert r.rate == near(test / control - 1 if control and test is not None else None, 3)
        for p, flag in ((r.p_value_tt, r.stat_significant_tt), (r.p_value_mw, r.stat_significant_mw)):
            assert flag == (None if p is None else p < 0.05)


def test_reports_of_all_requests_equal_single_reports(spark, small_dir):
    together = experiment_jobs.analyze_experiments(spark, small_dir)
    requests = tables.scan_requests(spark, small_dir)
    for number in (1, 2):
        alone = report.analyze_experiments(inputs.fact_table(spark, small_dir), requests.where(F.col("request_id") == number))
        part = together.where(F.col("request_id") == number)
        assert part.count() == alone.count() > 0
        assert part.exceptAll(alone).count() == 0
    summary = {
        (r.request_id, r.pplevel, r.control_id, r.test_id): r for r in experiment_jobs.significance_summary(spark, small_dir).collect()
    }
    assert len(summary) == together.select("request_id", "pplevel", "control_id", "test_id").distinct().count()


def test_repeated_tokens_and_order_lines_do_not_inflate_counts(spark, small_dir):
    counted = event_jobs.single_count_report(spark, small_dir)
    events = event_jobs._events(spark, small_dir).withColumn(
        "test_buckets", F.concat("test_buckets", F.lit(";"), "test_buckets")
    )
    repeated = event_counts.single_count_report(events, tables.scan_requests(spark, small_dir), inputs.STANDARD_BUILD)
    assert counted.count() == repeated.count() > 0
    assert counted.exceptAll(repeated).count() == 0


def test_sample_ratio_of_requests(spark, small_dir):
    day = "2024-03-05"
    # 40 users bring ten events each; bucket 1 gets three times the users of bucket 2
    events = spark.sql(
        f"""SELECT 'cpc' click_type, DATE '{day}' day, 200 pp, 1 geo_id, 1 price,
        concat(if(u % 4 = 0, '2,0,', '1,0,'), u, ';junk;1,0,') test_buckets FROM range(400) LATERAL VIEW
        explode(array(id % 40)) AS u"""
    )
    requests = spark.sql(
        f"""SELECT r request_id, array(1) test_ids, array(r + 1) control_ids, DATE '{day}' start_day,
        DATE '{day}' end_day, 20 num_splits, CAST(NULL AS INT) segment_geo_id FROM VALUES (1), (2) AS t(r)"""
    )
    registry = spark.createDataFrame([(1, 0.5), (2, 0.5)], "bucket_id int, traffic_share double")
    rows = event_counts.request_sample_ratio(events, requests, registry, inputs.STANDARD_BUILD).collect()
    found = {(r.request_id, r.bucket_id): r for r in rows}
    assert (found[1, 1]["events"], found[1, 2]["events"], found[2, 3]["events"]) == (300, 100, 0)
    variance = ((30 * 100 - 300**2 / 100) + (10 * 100 - 100**2 / 100)) / 99
    assert found[1, 1].dispersion == pytest.approx(100 * variance / 400)
    assert found[1, 1].statistic == pytest.approx(100 / found[1, 1].dispersion)
    assert found[1, 1].mismatch and found[2, 1].expected is None and found[2, 1].mismatch is None


def test_reports_from_stored_cubes_equal_reports_from_facts(spark, odd_dir):
    for spec in (inputs.STANDARD_EXPERIMENT, inputs.HOME_REGION_EXPERIMENT, inputs.FIFTY_SPLIT_EXPERIMENT):
        fresh = report.analyze_experiment(spark, inputs.fact_table(spark, odd_dir), spec)
        for _ in range(2):
            stored = experiment_jobs.stored_report(spark, odd_dir, spec)
            assert stored.count() == fresh.count() and stored.exceptAll(fresh).count() == 0
