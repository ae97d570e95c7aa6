"""Data-quality jobs, each a function of (spark, data_dir) returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armlift.operators import cleaning, metrics, quality, report
from armlift.plans.experiment_jobs import STANDARD_CUBE_CTES_SQL
from armlift.plans.inputs import (
    FACT_BUILD_CTES_SQL,
    MEMBERSHIP_TOKEN_CTES_SQL,
    STANDARD_BUILD,
    STANDARD_EXPERIMENT,
    clean_carts,
    clean_clicks,
    digits_int_sql,
    fact_table,
    valid_orders,
)
from armlift.session import shared_root
from armlift.sources import storage, tables


def _event_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"cpa": tables.scan_cart_events(spark, data_dir), "cpc": tables.scan_click_events(spark, data_dir)}


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many whole days rows of each log land after the day they belong to."""
    logs = _event_logs(spark, data_dir)
    logs["orders"] = tables.scan_order_lines(spark, data_dir)
    return quality.late_arrivals(logs)


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids held more than once, and whether the copies are identical."""
    return quality.duplicate_event_rows(_event_logs(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning check, per log and day."""
    clean = {"cpa": clean_carts(spark, data_dir), "cpc": clean_clicks(spark, data_dir)}
    return quality.cleaning_funnel(_event_logs(spark, data_dir), clean, STANDARD_BUILD)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing a cleaning check, stored as a quarantine beside the fact table."""
    rows = quality.rejected_events(_event_logs(spark, data_dir))
    path = f"{shared_root(spark)}/{storage.dataset_key(data_dir)}/quarantine/rejected_events"
    return storage.quarantine(spark, rows, path, ("log",))


def dedup_dropped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows removed as repeats of an offer in a page block, with the kept event."""
    passing = {name: cleaning.passes_checks(df, STANDARD_BUILD) for name, df in _event_logs(spark, data_dir).items()}
    return quality.dedup_dropped_events(passing)


def invalid_membership_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership tokens that cannot be analysed, stored as a quarantine for review."""
    rows = quality.invalid_membership_tokens(clean_carts(spark, data_dir), clean_clicks(spark, data_dir))
    path = f"{shared_root(spark)}/{storage.dataset_key(data_dir)}/quarantine/invalid_membership_tokens"
    return storage.quarantine(spark, rows, path, ("click_type",))


def unregistered_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric buckets in clean events that the experiment registry does not know."""
    return quality.unregistered_buckets(
        clean_carts(spark, data_dir), clean_clicks(spark, data_dir), tables.scan_registry(spark, data_dir)
    )


def unmatched_conversion_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys of clean clicks without a conversion rate."""
    return quality.unmatched_conversion_keys(clean_clicks(spark, data_dir), tables.scan_conversion_rates(spark, data_dir))


def duplicate_conversion_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion-rate keys present more than once."""
    return quality.duplicate_conversion_keys(tables.scan_conversion_rates(spark, data_dir))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order lines whose impression matches no clean cart event."""
    return quality.orphan_order_lines(valid_orders(spark, data_dir), clean_carts(spark, data_dir))


def orders_outside_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of clean cart impressions left out by the order window."""
    return quality.orders_outside_window(
        tables.scan_order_lines(spark, data_dir), clean_carts(spark, data_dir), STANDARD_BUILD
    )


def order_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cart events by the number of valid order lines they match."""
    return quality.order_fanout(clean_carts(spark, data_dir), valid_orders(spark, data_dir))


def cube_invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laws broken by the standard experiment cube; fails the run if there is any."""
    cube = metrics.experiment_cube(fact_table(spark, data_dir), STANDARD_EXPERIMENT)
    return quality.assert_cube_invariants(cube)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of every stored analysis request, one row each."""
    return quality.validate_requests(
        tables.scan_requests(spark, data_dir), tables.scan_registry(spark, data_dir), fact_table(spark, data_dir)
    )


def bucket_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when each bucket appears in the facts, beside the registry's plan."""
    return quality.bucket_activity(fact_table(spark, data_dir), tables.scan_registry(spark, data_dir))


def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits filled by each bucket of the standard experiment at each level."""
    cube = report.spec_cube(fact_table(spark, data_dir), STANDARD_EXPERIMENT)
    samples = metrics.level_rollup(cube)
    return quality.split_coverage(samples, STANDARD_EXPERIMENT.num_splits)


# DuckDB reference SQL of the jobs above, over the input tables as views.
_WITH = f"WITH {FACT_BUILD_CTES_SQL}"

_PASSES_CHECKS = f"""day BETWEEN DATE '{STANDARD_BUILD.start_day}' AND DATE '{STANDARD_BUILD.end_day}'
      AND (filter_code IS NULL OR filter_code = 0)
      AND (state_code IS NULL OR state_code = 1)
      AND show_uid IS NOT NULL AND show_uid <> ''
      AND test_buckets IS NOT NULL AND test_buckets <> ''"""

LATE_ARRIVALS_SQL = """
WITH lagged AS (
  SELECT 'cpa' AS log, day, arrived_at FROM cart_log
  UNION ALL SELECT 'cpc' AS log, day, arrived_at FROM click_log
  UNION ALL SELECT 'orders' AS log, creation_day AS day, arrived_at FROM order_log
)
SELECT log,
       CAST(floor((epoch_us(arrived_at) - epoch_us(CAST(day AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM lagged GROUP BY 1, 2"""

DUPLICATE_EVENT_ROWS_SQL = """
WITH cart_versions AS (SELECT *, count(*) AS n FROM cart_log GROUP BY ALL),
click_versions AS (SELECT *, count(*) AS n FROM click_log GROUP BY ALL),
versions AS (
  SELECT 'cpa' AS log, event_id, n FROM cart_versions
  UNION ALL SELECT 'cpc' AS log, event_id, n FROM click_versions
)
SELECT log, event_id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM versions GROUP BY 1, 2 HAVING sum(n) >= 2"""

CLEANING_FUNNEL_SQL = (
    _WITH
    + f""",
raw AS (
  SELECT 'cpa' AS log, day, filter_code, state_code, show_uid, test_buckets FROM cart_log
  UNION ALL SELECT 'cpc' AS log, day, filter_code, state_code, show_uid, test_buckets FROM click_log
),
flagged AS (
  SELECT log, day,
         (filter_code IS NOT NULL AND filter_code <> 0) AS fraud,
         (state_code IS NOT NULL AND state_code <> 1) AS staff,
         (show_uid IS NULL OR show_uid = '' OR test_buckets IS NULL OR test_buckets = '') AS blank
  FROM raw WHERE day BETWEEN DATE '{STANDARD_BUILD.start_day}' AND DATE '{STANDARD_BUILD.end_day}'
),
counted AS (
  SELECT log, day, count(*) AS raw_rows,
         count(*) FILTER (WHERE fraud) AS fraud_rows,
         count(*) FILTER (WHERE NOT fraud AND staff) AS staff_rows,
         count(*) FILTER (WHERE NOT fraud AND NOT staff AND blank) AS blank_id_rows,
         count(*) FILTER (WHERE NOT fraud AND NOT staff AND NOT blank) AS passing
  FROM flagged GROUP BY 1, 2
),
kept AS (
  SELECT 'cpa' AS log, day, count(*) AS kept FROM clean_cart_events GROUP BY 2
  UNION ALL SELECT 'cpc' AS log, day, count(*) AS kept FROM clean_click_events GROUP BY 2
)
SELECT c.log, c.day, c.raw_rows, c.fraud_rows, c.staff_rows, c.blank_id_rows,
       c.passing - coalesce(k.kept, 0) AS duplicate_rows, coalesce(k.kept, 0) AS kept_rows
FROM counted c LEFT JOIN kept k USING (log, day)"""
)

REJECTED_EVENTS_SQL = """
WITH events AS (
  SELECT 'cpa' AS log, event_id, day, filter_code, state_code, show_uid, test_buckets FROM cart_log
  UNION ALL SELECT 'cpc' AS log, event_id, day, filter_code, state_code, show_uid, test_buckets FROM click_log
),
reasons AS (
  SELECT log, event_id, day,
         CASE WHEN filter_code IS NOT NULL AND filter_code <> 0 THEN 'fraud'
              WHEN state_code IS NOT NULL AND state_code <> 1 THEN 'staff'
              WHEN show_uid IS NULL OR show_uid = '' THEN 'blank_show_uid'
              WHEN test_buckets IS NULL OR test_buckets = '' THEN 'blank_test_buckets' END AS reason
  FROM events
)
SELECT DISTINCT log, event_id, day, reason FROM reasons WHERE reason IS NOT NULL"""

DEDUP_DROPPED_EVENTS_SQL = f"""
WITH passing AS (
  SELECT 'cpa' AS log, event_id, day, ware_md5, block_id FROM cart_log WHERE {_PASSES_CHECKS}
  UNION ALL
  SELECT 'cpc' AS log, event_id, day, ware_md5, block_id FROM click_log WHERE {_PASSES_CHECKS}
),
kept AS (SELECT log, ware_md5, block_id, min(event_id) AS kept_event_id FROM passing GROUP BY 1, 2, 3)
SELECT DISTINCT p.log, p.event_id, p.day, k.kept_event_id
FROM passing p JOIN kept k
  ON p.log = k.log AND p.ware_md5 IS NOT DISTINCT FROM k.ware_md5 AND p.block_id IS NOT DISTINCT FROM k.block_id
WHERE p.event_id <> k.kept_event_id"""

INVALID_MEMBERSHIP_TOKENS_SQL = (
    _WITH
    + MEMBERSHIP_TOKEN_CTES_SQL
    + """,
problems AS (
  SELECT click_type, event_id, CAST(token_pos AS INTEGER) AS token_pos, token,
         CASE WHEN NOT regexp_full_match(bucket_text, '[0-9]+') THEN 'bad_bucket'
              WHEN slot_text IS NULL THEN 'missing_slot'
              WHEN NOT regexp_full_match(slot_text, '[0-9]+') THEN 'bad_slot' END AS problem
  FROM parsed
)
SELECT * FROM problems WHERE problem IS NOT NULL"""
)

UNREGISTERED_BUCKETS_SQL = (
    _WITH
    + MEMBERSHIP_TOKEN_CTES_SQL
    + f""",
numeric AS (
  SELECT click_type, event_id, day, {digits_int_sql("bucket_text")} AS bucket_id FROM parsed
)
SELECT bucket_id, count(*) AS tokens, count(DISTINCT click_type || ':' || event_id) AS events,
       min(day) AS first_day, max(day) AS last_day
FROM numeric
WHERE bucket_id IS NOT NULL AND bucket_id NOT IN (SELECT bucket_id FROM experiment_registry)
GROUP BY 1"""
)

UNMATCHED_CONVERSION_KEYS_SQL = (
    _WITH
    + """
SELECT c.hid, c.is_home_region, c.cpa, count(*) AS clicks, sum(c.price) AS price_total
FROM clean_click_events c
WHERE NOT EXISTS (
  SELECT 1 FROM conversion_rates r WHERE r.hid = c.hid AND r.cpa = c.cpa AND r.is_home_region = c.is_home_region
)
GROUP BY 1, 2, 3"""
)

DUPLICATE_CONVERSION_KEYS_SQL = """
SELECT hid, is_home_region, cpa, count(*) AS n_rows, min(aconv_b) AS min_rate, max(aconv_b) AS max_rate,
       count(*) - count(aconv_b) AS null_rates
FROM conversion_rates GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

ORPHAN_ORDER_LINES_SQL = (
    _WITH
    + """
SELECT DISTINCT o.* FROM valid_order_lines o
WHERE NOT EXISTS (SELECT 1 FROM clean_cart_events c WHERE c.show_uid = o.show_uid)"""
)

ORDERS_OUTSIDE_WINDOW_SQL = (
    _WITH
    + f""",
firsts AS (SELECT show_uid, min(day) AS first_event_day FROM clean_cart_events GROUP BY 1)
SELECT DISTINCT o.order_id, o.line_no, o.show_uid, o.creation_day, f.first_event_day,
       CAST(o.creation_day - f.first_event_day AS INTEGER) AS lag_days
FROM order_log o JOIN firsts f ON o.show_uid = f.show_uid
WHERE NOT o.order_is_fake AND NOT o.buyer_is_fake AND NOT o.shop_is_fake AND o.show_uid <> ''
  AND (o.creation_day < DATE '{STANDARD_BUILD.start_day}' OR o.creation_day > DATE '{STANDARD_BUILD.order_end_day}')"""
)

ORDER_FANOUT_SQL = (
    _WITH
    + """,
numbered AS (SELECT row_number() OVER () AS rid, show_uid FROM clean_cart_events),
matched AS (
  SELECT n.rid, count(o.order_id) AS k
  FROM numbered n LEFT JOIN valid_order_lines o ON n.show_uid = o.show_uid GROUP BY n.rid
)
SELECT CAST(k AS BIGINT) AS matched_lines, count(*) AS cart_events FROM matched GROUP BY 1"""
)

SPLIT_COVERAGE_SQL = (
    STANDARD_CUBE_CTES_SQL
    + f""",
coverage AS (
  SELECT pplevel, test_bucket_id, count(*) AS n_splits, bool_or(split_id IS NULL) AS has_null_split,
         list(split_id) AS ids, min(all_clicks_num) AS min_clicks, max(all_clicks_num) AS max_clicks
  FROM rollup GROUP BY pplevel, test_bucket_id
)
SELECT pplevel, CAST(test_bucket_id AS INTEGER) AS test_bucket_id, n_splits, has_null_split,
       [x FOR x IN range(0, {STANDARD_EXPERIMENT.num_splits}) IF NOT list_contains(ids, x)] AS missing_splits,
       CAST(min_clicks AS BIGINT) AS min_clicks, CAST(max_clicks AS BIGINT) AS max_clicks
FROM coverage"""
)

BUCKET_ACTIVITY_SQL = (
    _WITH
    + f""",
fact_buckets AS (
  SELECT bucket_id, click_type, day
  FROM (SELECT {digits_int_sql("test_bucket_id")} AS bucket_id, click_type, day FROM facts)
  WHERE bucket_id IS NOT NULL
),
ids AS (SELECT bucket_id FROM experiment_registry UNION SELECT bucket_id FROM fact_buckets),
per_bucket AS (
  SELECT bucket_id, count(*) AS fact_rows, count(*) FILTER (WHERE click_type = 'cpa') AS cpa_rows,
         count(*) FILTER (WHERE click_type = 'cpc') AS cpc_rows, min(day) AS first_day, max(day) AS last_day
  FROM fact_buckets GROUP BY 1
),
outside AS (
  SELECT f.bucket_id, count(DISTINCT f.day) AS n
  FROM fact_buckets f JOIN experiment_registry r USING (bucket_id)
  WHERE f.day < r.started OR (r.ended IS NOT NULL AND f.day > r.ended)
  GROUP BY 1
)
SELECT i.bucket_id, r.bucket_id IS NOT NULL AS in_registry, lower(trim(r.role)) AS role,
       coalesce(p.fact_rows, 0) AS fact_rows, coalesce(p.cpa_rows, 0) AS cpa_rows, coalesce(p.cpc_rows, 0) AS cpc_rows,
       p.first_day, p.last_day,
       CASE WHEN r.bucket_id IS NOT NULL THEN coalesce(o.n, 0) END AS days_outside_plan
FROM ids i
LEFT JOIN experiment_registry r USING (bucket_id)
LEFT JOIN per_bucket p USING (bucket_id)
LEFT JOIN outside o USING (bucket_id)"""
)

VALIDATE_REQUESTS_SQL = (
    _WITH
    + f""",
ids AS (
  SELECT DISTINCT request_id, bucket_id
  FROM (SELECT request_id, unnest(list_concat(test_ids, control_ids)) AS bucket_id FROM analysis_requests)
),
request_rows AS (
  SELECT DISTINCT r.request_id, {digits_int_sql("f.test_bucket_id")} AS bucket_id
  FROM analysis_requests r JOIN facts f
    ON f.pp_market AND f.day BETWEEN r.start_day AND r.end_day
   AND (r.segment_geo_id IS NULL OR f.geo_id = r.segment_geo_id)
)
SELECT request_id, 'unknown_bucket' AS problem, bucket_id FROM ids
WHERE bucket_id NOT IN (SELECT bucket_id FROM experiment_registry)
UNION ALL
SELECT i.request_id, 'bucket_without_rows' AS problem, i.bucket_id FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM request_rows x WHERE x.request_id = i.request_id AND x.bucket_id = i.bucket_id)
UNION ALL
SELECT DISTINCT request_id, 'arm_overlap' AS problem, bucket_id
FROM (SELECT request_id, unnest(test_ids) AS bucket_id, control_ids FROM analysis_requests)
WHERE list_contains(control_ids, bucket_id)
UNION ALL
SELECT i.request_id, 'mixed_experiments' AS problem, CAST(NULL AS INTEGER) AS bucket_id
FROM ids i JOIN experiment_registry g USING (bucket_id)
GROUP BY i.request_id HAVING count(DISTINCT g.experiment_id) > 1
UNION ALL
SELECT request_id, 'bad_days' AS problem, CAST(NULL AS INTEGER) AS bucket_id FROM analysis_requests
WHERE start_day > end_day
UNION ALL
SELECT request_id, 'bad_splits' AS problem, CAST(NULL AS INTEGER) AS bucket_id FROM analysis_requests
WHERE num_splits < 1"""
)
