"""Jobs that count events once per bucket instead of summing fact rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from armlift.operators import event_counts
from armlift.plans.inputs import (
    FACT_BUILD_CTES_SQL,
    MEMBERSHIP_TOKEN_CTES_SQL,
    STANDARD_BUILD,
    clean_carts,
    clean_clicks,
    digits_int_sql,
    valid_orders,
)
from armlift.session import shared_root
from armlift.sources import storage, tables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_counts.clean_events(clean_carts(spark, data_dir), clean_clicks(spark, data_dir))


def single_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click metrics of every stored request, unaffected by order lines, rates and repeated tokens."""
    return event_counts.single_count_report(
        _events(spark, data_dir), tables.scan_requests(spark, data_dir), STANDARD_BUILD
    )


def credited_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores all valid order lines with the cart event each is credited to, and reads them back."""
    path = f"{shared_root(spark)}/{storage.dataset_key(data_dir)}/credited_lines/{uuid.uuid4().hex}"
    event_counts.credit_order_lines(clean_carts(spark, data_dir), valid_orders(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def credited_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order metrics of every stored request, each order line credited to one cart event."""
    return event_counts.credited_order_report(
        clean_carts(spark, data_dir),
        clean_clicks(spark, data_dir),
        credited_order_lines(spark, data_dir),
        tables.scan_requests(spark, data_dir),
        STANDARD_BUILD,
    )


def dated_expected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected orders per bucket and day at the conversion rates in force on each day."""
    return event_counts.dated_expected_orders(clean_clicks(spark, data_dir), tables.scan_rate_history(spark, data_dir))


def request_sample_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored request, whether its traffic splits between its buckets as planned."""
    return event_counts.request_sample_ratio(
        _events(spark, data_dir),
        tables.scan_requests(spark, data_dir),
        tables.scan_registry(spark, data_dir),
        STANDARD_BUILD,
    )


# DuckDB reference SQL: every click looks up the history row in force on its day.
DATED_EXPECTED_ORDERS_SQL = f"""WITH {FACT_BUILD_CTES_SQL}{MEMBERSHIP_TOKEN_CTES_SQL},
buckets AS (
  SELECT DISTINCT event_id, {digits_int_sql("bucket_text")} AS test_bucket_id FROM parsed WHERE click_type = 'cpc'
),
rated AS (
  SELECT c.event_id, c.day, h.aconv_b,
         row_number() OVER (PARTITION BY c.event_id ORDER BY h.valid_from DESC NULLS LAST, h.rate_id DESC) AS pick
  FROM clean_click_events c LEFT JOIN conversion_rate_history h
    ON c.hid = h.hid AND c.cpa = h.cpa AND c.is_home_region = h.is_home_region AND h.valid_from <= c.day
)
SELECT day, test_bucket_id, count(*) AS clicks, count(*) - count(aconv_b) AS unrated_clicks,
       CAST(sum(aconv_b) AS DECIMAL(28,8)) AS expected_orders
FROM rated JOIN buckets USING (event_id)
WHERE pick = 1 AND test_bucket_id IS NOT NULL
GROUP BY day, test_bucket_id"""
