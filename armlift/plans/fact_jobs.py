"""Jobs of the fact build, each a function of (spark, data_dir) returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armlift.operators import attribution, facts
from armlift.plans.inputs import FACT_BUILD_CTES_SQL, STANDARD_BUILD, clean_carts, clean_clicks, valid_orders
from armlift.sources import tables


def clean_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart events that pass the build's checks, one per offer and page block."""
    return clean_carts(spark, data_dir)


def clean_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks that pass the build's checks, one per offer and page block, with the home flag."""
    return clean_clicks(spark, data_dir)


def valid_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that may be attributed, with billed flag and billed revenue."""
    return valid_orders(spark, data_dir)


def attribute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay-per-action rows: each clean cart event with every valid line of its impression."""
    return attribution.attribute_orders(
        clean_carts(spark, data_dir), valid_orders(spark, data_dir), STANDARD_BUILD
    )


def lookup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay-per-click rows with expected orders from the conversion-rate lookup."""
    return attribution.lookup_conversion(
        clean_clicks(spark, data_dir), tables.scan_conversion_rates(spark, data_dir), STANDARD_BUILD
    )


def explode_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership tokens of every clean event of both logs."""
    return facts.explode_buckets(clean_carts(spark, data_dir), clean_clicks(spark, data_dir))


def placement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement levels of every placement code found in the logs."""
    return facts.placement_flags(
        tables.scan_cart_events(spark, data_dir), tables.scan_click_events(spark, data_dir), STANDARD_BUILD.levels
    )


def estimate_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimated expected orders per click by category, home flag and offer flag."""
    attributed = attribution.attribute_orders(
        clean_carts(spark, data_dir), valid_orders(spark, data_dir), STANDARD_BUILD, extra_columns=("ware_md5",)
    )
    return attribution.estimate_conversion_rates(clean_clicks(spark, data_dir), attributed, STANDARD_BUILD)


def conversion_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversion rates beside the rates re-estimated from clicks and orders, per key."""
    return attribution.conversion_rate_drift(
        estimate_conversion_rates(spark, data_dir), tables.scan_conversion_rates(spark, data_dir)
    )


# DuckDB reference SQL of the jobs above, over the input tables as views.
_WITH = f"WITH {FACT_BUILD_CTES_SQL}\n"

CLEAN_CART_EVENTS_SQL = _WITH + "SELECT * FROM clean_cart_events"

CLEAN_CLICK_EVENTS_SQL = _WITH + "SELECT * FROM clean_click_events"

VALID_ORDER_LINES_SQL = _WITH + "SELECT * FROM valid_order_lines"

ATTRIBUTE_ORDERS_SQL = _WITH + "SELECT * FROM attribute_orders"

LOOKUP_CONVERSION_SQL = _WITH + (
    "SELECT event_id, show_uid, day, pp, geo_id, click_price_rub, test_buckets, orders_num FROM lookup_conversion"
)

EXPLODE_BUCKETS_SQL = _WITH + """,
events AS (
  SELECT 'cpa' AS click_type, event_id, string_split(test_buckets, ';') AS pieces FROM clean_cart_events
  UNION ALL
  SELECT 'cpc' AS click_type, event_id, string_split(test_buckets, ';') AS pieces FROM clean_click_events
),
tokens AS (
  SELECT click_type, event_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) - 1 AS token_pos FROM events
)
SELECT click_type, event_id, CAST(token_pos AS INTEGER) AS token_pos,
       string_split(token, ',')[1] AS test_bucket_id, string_split(token, ',')[3] AS test_bucket_split_id
FROM tokens"""

PLACEMENT_FLAGS_SQL = _WITH + """
SELECT DISTINCT pp, pp_do, pp_km, pp_market FROM (
  SELECT pp,
         coalesce(pp IN ({do}), false) AS pp_do,
         coalesce(pp IN ({km}), false) AS pp_km,
         coalesce(pp IN ({market}), false) AS pp_market
  FROM (SELECT pp FROM cart_log UNION ALL SELECT pp FROM click_log) codes
) flagged""".format(
    do=", ".join(map(str, STANDARD_BUILD.levels["pp_do"])),
    km=", ".join(map(str, STANDARD_BUILD.levels["pp_km"])),
    market=", ".join(map(str, STANDARD_BUILD.levels["pp_market"])),
)

BUILD_CLICK_FACTS_SQL = _WITH + "SELECT * FROM facts"

ESTIMATE_CONVERSION_RATES_SQL = _WITH + """,
cart_offer_orders AS (
  SELECT c.ware_md5, CASE WHEN c.geo_id = 213 THEN 1 ELSE 0 END AS is_home_region,
         sum(CASE WHEN o.order_id IS NOT NULL THEN 1 ELSE 0 END) AS offer_orders
  FROM clean_cart_events c LEFT JOIN valid_order_lines o ON c.show_uid = o.show_uid
  WHERE c.ware_md5 IS NOT NULL
  GROUP BY 1, 2
),
key_clicks AS (
  SELECT ware_md5, is_home_region, hid, cpa, count(*) AS key_clicks
  FROM clean_click_events
  WHERE ware_md5 IS NOT NULL AND hid IS NOT NULL AND cpa IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
weighted AS (
  SELECT k.hid, k.is_home_region, k.cpa, k.key_clicks,
         CAST(coalesce(o.offer_orders, 0) AS DOUBLE) * k.key_clicks
           / sum(k.key_clicks) OVER (PARTITION BY k.ware_md5, k.is_home_region) AS share
  FROM key_clicks k LEFT JOIN cart_offer_orders o USING (ware_md5, is_home_region)
)
SELECT hid, is_home_region, cpa, sum(key_clicks) AS clicks, count(*) AS offers, sum(share) AS orders,
       CAST(sum(share) / sum(key_clicks) AS DECIMAL(18,8)) AS aconv_b
FROM weighted
GROUP BY 1, 2, 3"""

CONVERSION_RATE_DRIFT_SQL = (
    ESTIMATE_CONVERSION_RATES_SQL.replace(
        "SELECT hid, is_home_region, cpa, sum(key_clicks)", ",\nestimates AS (\nSELECT hid, is_home_region, cpa, sum(key_clicks)", 1
    )
    + """
),
logged AS (
  SELECT hid, is_home_region, cpa, count(*) AS logged_rows, CAST(sum(aconv_b) AS DECIMAL(28,8)) AS logged_rate
  FROM conversion_rates GROUP BY 1, 2, 3
)
SELECT coalesce(l.hid, e.hid) AS hid, coalesce(l.is_home_region, e.is_home_region) AS is_home_region,
       coalesce(l.cpa, e.cpa) AS cpa, coalesce(l.logged_rows, 0) AS logged_rows, l.logged_rate,
       e.aconv_b AS estimated_rate, coalesce(e.clicks, 0) AS clicks,
       CAST(e.aconv_b AS DOUBLE) - CAST(l.logged_rate AS DOUBLE) AS drift
FROM logged l FULL JOIN estimates e
  ON l.hid = e.hid AND l.is_home_region = e.is_home_region AND l.cpa = e.cpa"""
)
