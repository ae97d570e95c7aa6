"""Jobs that ask how far the experiment reports can be trusted."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.operators import (
    calibration,
    interactions,
    metrics,
    price_quantiles,
    restatement,
    slot_reports,
    stats,
)
from armlift.operators import joint_effects as joint
from armlift.operators import offer_reach as reach
from armlift.operators import price_drivers as drivers
from armlift.operators.report import KEYS, samples_long
from armlift.plans.inputs import STANDARD_BUILD, clean_clicks, fact_table, fact_version
from armlift.session import shared_root
from armlift.sources import storage, tables

#: Splits that control traffic is divided into before it is halved.
CALIBRATION_SPLITS = 100


def interaction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an experiment's effect on click price depends on the arm of another experiment."""
    return interactions.interaction_effects(
        clean_clicks(spark, data_dir), tables.scan_registry(spark, data_dir), STANDARD_BUILD
    )


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each stored request's totals change while late log and order rows land."""
    return restatement.report_restatement(
        tables.scan_cart_events(spark, data_dir),
        tables.scan_click_events(spark, data_dir),
        tables.scan_order_lines(spark, data_dir),
        tables.scan_conversion_rates(spark, data_dir),
        tables.scan_requests(spark, data_dir),
        STANDARD_BUILD,
    )


def false_alarm_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often both tests of the report find a difference between halves of one control bucket."""
    registry = tables.scan_registry(spark, data_dir)
    controls = registry.where(F.lower(F.trim("role")) == "control").agg(F.collect_set("bucket_id").alias("control_ids"))
    requests = controls.select(
        F.lit(0).alias("request_id"),
        F.array().cast("array<int>").alias("test_ids"),
        "control_ids",
        F.lit(STANDARD_BUILD.start_day).alias("start_day"),
        F.lit(STANDARD_BUILD.end_day).alias("end_day"),
        F.lit(CALIBRATION_SPLITS).alias("num_splits"),
        F.lit(None).cast("int").alias("segment_geo_id"),
    )
    cubes = metrics.request_cubes(fact_table(spark, data_dir), requests)
    return calibration.false_alarm_rate(samples_long(cubes))


def lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lift of the stored requests' reports with a 95% interval from resampled slots."""
    return slot_reports.lift_intervals(fact_table(spark, data_dir), tables.scan_requests(spark, data_dir))


def sequential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored requests' reports as of each day, with p-values and intervals that allow daily reading."""
    return slot_reports.sequential_report(
        fact_table(spark, data_dir),
        tables.scan_requests(spark, data_dir),
        STANDARD_BUILD.start_day,
        STANDARD_BUILD.end_day,
    )


def detectable_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest effect that each comparison of the stored requests could reliably have found."""
    requests = tables.scan_requests(spark, data_dir)
    samples = samples_long(metrics.request_cubes(fact_table(spark, data_dir), requests))
    found = stats.detectable_effects(samples, stats.comparison_grid(requests, KEYS), KEYS)
    return found.withColumns({name: F.col(name).cast("int") for name in ("control_id", "test_id")})


def price_quantile_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and upper click prices of the stored requests' test and control buckets, with intervals."""
    return price_quantiles.price_quantile_effects(
        clean_clicks(spark, data_dir), tables.scan_requests(spark, data_dir), STANDARD_BUILD
    )


def offer_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily summaries of clicked offers, written once for each state of the logs."""
    root, version = f"{shared_root(spark)}/{storage.dataset_key(data_dir)}/offer_reach", fact_version(spark, data_dir)
    path = storage.published_path(spark, root, version)
    if not path:
        path = f"{root}/{version}-{uuid.uuid4().hex[:12]}"
        reach.daily_offers(clean_clicks(spark, data_dir)).write.partitionBy("day").parquet(path)
        storage.publish(spark, root, version, path)
    return spark.read.schema(reach.SUMMARIES).parquet(path)


def offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different offers each bucket's users clicked, per region and recent span of days."""
    return reach.offer_reach(offer_summaries(spark, data_dir), STANDARD_BUILD.start_day, STANDARD_BUILD.end_day)


def joint_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment's effect on click price, corrected for all other experiments."""
    return joint.joint_effects(clean_clicks(spark, data_dir), tables.scan_registry(spark, data_dir), STANDARD_BUILD)


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in click price of the stored requests, split into category mix and prices within categories."""
    return drivers.price_drivers(clean_clicks(spark, data_dir), tables.scan_requests(spark, data_dir), STANDARD_BUILD)
