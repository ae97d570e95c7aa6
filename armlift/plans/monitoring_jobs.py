"""Monitoring jobs, each a function of (spark, data_dir) returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.operators import attribution, monitoring
from armlift.plans.experiment_jobs import CUBE_METRICS_SQL
from armlift.plans.inputs import (
    FACT_BUILD_CTES_SQL,
    MEMBERSHIP_TOKEN_CTES_SQL,
    STANDARD_BUILD,
    clean_carts,
    clean_clicks,
    digits_int_sql,
    fact_table,
    valid_orders,
)
from armlift.sources import tables


def daily_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten experiment metrics per bucket and day, for monitoring over time."""
    return monitoring.daily_bucket_metrics(fact_table(spark, data_dir))


def category_click_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click spend and expected orders per product category; a repeated lookup key adds up its rates."""
    rates = tables.scan_conversion_rates(spark, data_dir)
    summed = rates.groupBy(*attribution.LOOKUP_KEYS).agg(F.sum("aconv_b").alias("aconv_b"))
    rows = attribution.lookup_conversion(clean_clicks(spark, data_dir), summed, STANDARD_BUILD, ("hid",))
    return monitoring.category_click_summary(rows)


def region_click_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks, carts, spend and billed revenue per region."""
    carts = clean_carts(spark, data_dir)
    cpa_rows = attribution.attribute_orders(carts, valid_orders(spark, data_dir), STANDARD_BUILD)
    return monitoring.region_click_summary(clean_clicks(spark, data_dir), carts, cpa_rows, STANDARD_BUILD)


def placement_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clean events and spend at each placement level."""
    return monitoring.placement_level_daily(clean_carts(spark, data_dir), clean_clicks(spark, data_dir), STANDARD_BUILD)


def order_attribution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean cart events per day that lead to an order, and to a billed one."""
    return monitoring.order_attribution_rate(clean_carts(spark, data_dir), valid_orders(spark, data_dir))


def top_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty offers with the most clean clicks."""
    return monitoring.top_offers(clean_clicks(spark, data_dir), 20)


def slot_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean membership tokens per registry bucket and slot."""
    return monitoring.slot_distribution(
        clean_carts(spark, data_dir), clean_clicks(spark, data_dir), tables.scan_registry(spark, data_dir)
    )


def sample_ratio_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, whether clean traffic splits over its buckets as the registry plans."""
    return monitoring.sample_ratio_mismatch(
        clean_carts(spark, data_dir), clean_clicks(spark, data_dir), tables.scan_registry(spark, data_dir)
    )


def bucket_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events in buckets of two different experiments at once."""
    return monitoring.bucket_overlap(
        clean_carts(spark, data_dir), clean_clicks(spark, data_dir), tables.scan_registry(spark, data_dir)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate click-price quantiles per bucket."""
    return monitoring.approx_price_quantiles(clean_clicks(spark, data_dir))


def approx_distinct_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct impressions per bucket and day of the facts."""
    return monitoring.approx_distinct_impressions(fact_table(spark, data_dir))


# DuckDB reference SQL of the exact jobs above, over the input tables as views.
_WITH = f"WITH {FACT_BUILD_CTES_SQL}"


def _level_case() -> str:
    arms = " ".join(
        f"WHEN '{name}' THEN coalesce(pp IN ({', '.join(map(str, codes))}), false)"
        for name, codes in STANDARD_BUILD.levels.items()
    )
    return f"CASE l.pplevel {arms} END"


DAILY_BUCKET_METRICS_SQL = (
    _WITH
    + f""",
bucket_rows AS (SELECT *, {digits_int_sql("test_bucket_id")} AS bucket FROM facts WHERE pp_market)
SELECT day, bucket AS test_bucket_id,{CUBE_METRICS_SQL}
FROM bucket_rows WHERE bucket IS NOT NULL GROUP BY day, bucket"""
)

CATEGORY_CLICK_SUMMARY_SQL = (
    _WITH
    + """,
per_event AS (
  SELECT hid, event_id, any_value(click_price_rub) AS price, sum(orders_num) AS orders,
         count(orders_num) = 0 AS no_rate
  FROM lookup_conversion GROUP BY hid, event_id
)
SELECT hid, count(*) AS clicks, CAST(sum(price) AS DECIMAL(30,2)) AS price_total,
       CAST(sum(orders) AS DECIMAL(28,8)) AS expected_orders, count(*) FILTER (WHERE no_rate) AS clicks_without_rate
FROM per_event GROUP BY hid"""
)

REGION_CLICK_SUMMARY_SQL = (
    _WITH
    + """,
regions AS (SELECT geo_id FROM clean_click_events UNION SELECT geo_id FROM clean_cart_events),
cpc AS (
  SELECT geo_id, count(*) AS n, sum(CAST(price * 0.3 AS DECIMAL(20,2))) AS money FROM clean_click_events GROUP BY 1
),
cpa AS (SELECT geo_id, count(*) AS n FROM clean_cart_events GROUP BY 1),
att AS (
  SELECT geo_id, count(*) FILTER (WHERE orders_num = 1) AS orders, sum(revenue_is_billed_rub) AS revenue
  FROM attribute_orders GROUP BY 1
)
SELECT g.geo_id, coalesce(g.geo_id = 213, false) AS is_home,
       coalesce(cpc.n, 0) AS cpc_clicks, coalesce(cpa.n, 0) AS cpa_clicks,
       CAST(coalesce(cpc.money, 0) AS DECIMAL(30,2)) AS cpc_money, coalesce(att.orders, 0) AS cpa_orders,
       CAST(coalesce(att.revenue, 0) AS DECIMAL(31,2)) AS cpa_billed_revenue
FROM regions g
LEFT JOIN cpc ON g.geo_id IS NOT DISTINCT FROM cpc.geo_id
LEFT JOIN cpa ON g.geo_id IS NOT DISTINCT FROM cpa.geo_id
LEFT JOIN att ON g.geo_id IS NOT DISTINCT FROM att.geo_id"""
)

PLACEMENT_LEVEL_DAILY_SQL = (
    _WITH
    + f""",
events AS (
  SELECT day, pp, price, 'cpa' AS click_type FROM clean_cart_events
  UNION ALL SELECT day, pp, price, 'cpc' AS click_type FROM clean_click_events
),
flagged AS (
  SELECT e.*, l.pplevel, {_level_case()} AS in_level
  FROM events e, (VALUES ('pp_do'), ('pp_km'), ('pp_market')) l(pplevel)
)
SELECT day, pplevel,
       count(*) FILTER (WHERE in_level AND click_type = 'cpc') AS cpc_clicks,
       count(*) FILTER (WHERE in_level AND click_type = 'cpa') AS cpa_clicks,
       CAST(coalesce(sum(CAST(price * 0.3 AS DECIMAL(20,2))) FILTER (WHERE in_level), 0) AS DECIMAL(30,2)) AS money
FROM flagged GROUP BY day, pplevel"""
)

ORDER_ATTRIBUTION_RATE_SQL = (
    _WITH
    + """,
per_uid AS (SELECT show_uid, max(order_is_billed) AS billed FROM valid_order_lines GROUP BY 1)
SELECT c.day, count(*) AS cart_events, count(p.billed) AS with_order,
       count(*) FILTER (WHERE p.billed = 1) AS with_billed,
       count(p.billed) / count(*) AS order_rate, count(*) FILTER (WHERE p.billed = 1) / count(*) AS billed_rate
FROM clean_cart_events c LEFT JOIN per_uid p USING (show_uid) GROUP BY c.day"""
)

TOP_OFFERS_SQL = (
    _WITH
    + """,
per_offer AS (
  SELECT ware_md5, count(*) AS clicks, coalesce(sum(price), 0) AS price_total
  FROM clean_click_events WHERE ware_md5 IS NOT NULL GROUP BY 1
),
ranked AS (SELECT row_number() OVER (ORDER BY clicks DESC, ware_md5 ASC) AS pos, * FROM per_offer)
SELECT CAST(pos AS INTEGER) AS rank, ware_md5, clicks, clicks / (SELECT count(*) FROM clean_click_events) AS share,
       CAST(price_total AS BIGINT) AS price_total
FROM ranked WHERE pos <= 20"""
)

SLOT_DISTRIBUTION_SQL = (
    _WITH
    + MEMBERSHIP_TOKEN_CTES_SQL
    + f""",
numeric AS (
  SELECT click_type, {digits_int_sql("bucket_text")} AS bucket_id, {digits_int_sql("slot_text", "BIGINT")} AS slot
  FROM parsed
),
per_slot AS (
  SELECT bucket_id, slot, count(*) FILTER (WHERE click_type = 'cpa') AS cpa_tokens,
         count(*) FILTER (WHERE click_type = 'cpc') AS cpc_tokens
  FROM numeric
  WHERE bucket_id IN (SELECT bucket_id FROM experiment_registry) AND slot IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, (cpa_tokens + cpc_tokens) / sum(cpa_tokens + cpc_tokens) OVER (PARTITION BY bucket_id) AS share
FROM per_slot"""
)

# Observed and expected traffic and the chi-square statistic of the sample-ratio check; the
# p-value needs a chi-square tail, which the SQL engine lacks, so it is not stated here.
SAMPLE_RATIO_COUNTS_SQL = (
    _WITH
    + MEMBERSHIP_TOKEN_CTES_SQL
    + f""",
members AS (
  SELECT DISTINCT p.click_type, p.event_id, r.bucket_id
  FROM parsed p JOIN experiment_registry r ON {digits_int_sql("p.bucket_text")} = r.bucket_id
  WHERE p.day >= r.started AND (r.ended IS NULL OR p.day <= r.ended)
),
observed AS (SELECT bucket_id, count(*) AS observed FROM members GROUP BY 1),
buckets AS (
  SELECT r.experiment_id, r.bucket_id, coalesce(o.observed, 0) AS observed,
    sum(coalesce(o.observed, 0)) OVER (PARTITION BY r.experiment_id)
      * (r.traffic_share / nullif(sum(r.traffic_share) OVER (PARTITION BY r.experiment_id), 0)) AS expected,
    count(*) OVER (PARTITION BY r.experiment_id) - 1 AS df
  FROM experiment_registry r LEFT JOIN observed o USING (bucket_id)
)
SELECT experiment_id, bucket_id, observed, expected,
  CASE WHEN count(CASE WHEN expected > 0 THEN 1 END) OVER w = count(*) OVER w
    THEN sum(CASE WHEN expected > 0 THEN power(observed - expected, 2) / expected END) OVER w END AS chi_square,
  df
FROM buckets
WINDOW w AS (PARTITION BY experiment_id)"""
)

BUCKET_OVERLAP_SQL = (
    _WITH
    + MEMBERSHIP_TOKEN_CTES_SQL
    + f""",
members AS (
  SELECT DISTINCT p.click_type, p.event_id, r.bucket_id, r.experiment_id
  FROM parsed p JOIN experiment_registry r ON {digits_int_sql("p.bucket_text")} = r.bucket_id
)
SELECT a.bucket_id AS bucket_a, b.bucket_id AS bucket_b, count(*) AS events
FROM members a JOIN members b
  ON a.click_type = b.click_type AND a.event_id = b.event_id
 AND a.bucket_id < b.bucket_id AND a.experiment_id <> b.experiment_id
GROUP BY 1, 2"""
)
