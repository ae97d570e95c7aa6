"""Stored facts and cubes follow the data and the rules they were made from."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from armlift.operators import facts, metrics, quality
from armlift.plans import experiment_jobs, inputs
from armlift.sources import storage, tables
from armlift.streaming import counter_stream

MAIN_TABLES = ("cart_log", "order_log", "conversion_rates", "experiment_registry", "analysis_requests")


@pytest.fixture
def growing_dir(spark, small_dir, tmp_path):
    """A copy of the tables whose click log holds only the first week so far."""
    for name in MAIN_TABLES:
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    clicks = tables.scan_click_events(spark, small_dir)
    clicks.where("day < '2024-03-11'").write.parquet(f"{tmp_path}/click_log.parquet")
    return str(tmp_path)


def test_running_reports_keep_their_files_when_facts_are_rebuilt(spark, small_dir):
    reading = inputs.fact_table(spark, small_dir)
    rows = reading.count()
    first, second = (inputs.store_facts(spark, small_dir) for _ in range(2))
    assert first != second and reading.count() == rows
    root, version = inputs.fact_root(spark, small_dir), inputs.fact_version(spark, small_dir)
    assert storage.published_path(spark, root, version) == second


#: Digest of the facts and of the cube on the fixture below, by rules version. A
#: change that alters the rows needs a new version, or old tables would be served.
FACT_DIGESTS = {"1": 43179361097}
CUBE_DIGESTS = {"1": 3170485285}


def _digest(df) -> int:
    text = F.concat_ws("|", *(F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in sorted(df.columns)))
    return df.agg(F.sum(F.crc32(text.cast("binary")))).first()[0]


def test_rebuilt_days_without_rows_are_emptied(spark, tmp_path):
    rows = "SELECT id, DATE '2024-03-10' + int(id) AS day FROM range(4)"
    path, staged = f"{tmp_path}/facts", f"{tmp_path}/staged"
    spark.sql(rows).write.partitionBy("day").parquet(path)
    spark.sql("SELECT 9L AS id, DATE '2024-03-12' AS day").write.parquet(staged)
    storage.replace_fact_days(spark.read.parquet(staged), path, [dt.date(2024, 3, 11), dt.date(2024, 3, 12)])
    found = spark.read.parquet(path).orderBy("day").collect()
    assert [(r.id, r.day.day) for r in found] == [(0, 10), (9, 12), (3, 13)]


def test_bucket_text_with_a_line_break_is_not_a_number(spark):
    rows = spark.createDataFrame([("55410\n",), ("055410",)], "test_bucket_id string")
    assert [r[0] for r in rows.select(metrics.bucket_id_column()).collect()] == [None, 55410]


def test_a_request_without_splits_still_finds_its_buckets(spark, small_dir):
    requests = tables.scan_requests(spark, small_dir).where("request_id = 1").withColumn("num_splits", F.lit(0))
    found = quality.validate_requests(
        requests, tables.scan_registry(spark, small_dir), inputs.fact_table(spark, small_dir)
    )
    assert [r.problem for r in found.collect()] == ["bad_splits"]


def test_counts_that_cancel_out_stay_cancelled(spark, tmp_path):
    path, day = f"{tmp_path}/counters", dt.date(2024, 3, 5)
    for batch, sign in enumerate((1, -1)):
        deltas = spark.createDataFrame([(day, 55410, sign, sign)], counter_stream.COUNTERS)
        counter_stream.merge_deltas(deltas, batch, path)
        assert counter_stream.read_counters(spark, path).count() == 1 - batch


def test_request_jobs_read_only_the_days_and_buckets_they_need(spark, small_dir):
    scans = lambda job: [
        line for line in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString().split("\n")
        if "FileScan" in line and "bucket_id" in line
    ]
    assert "min(start_day)" in scans(experiment_jobs.request_cubes)[0].split("PartitionFilters")[1]
    assert "In(bucket_id" in scans(experiment_jobs.experiment_cube)[0].split("PushedFilters")[1]
