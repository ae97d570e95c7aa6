"""The standard parameters of the jobs and the lazily built fact table.

``STANDARD_BUILD`` is the full event span of the logs. ``STANDARD_EXPERIMENT``
is the standard comparison of the ranking experiment: two test arms against
two control arms over its first three weeks.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.config import BuildSpec, ExperimentSpec
from armlift.functions.columns import digits_to_int
from armlift.operators import cleaning, facts
from armlift.session import expanding_session, shared_root
from armlift.sources import storage, tables

#: Raise when a change to the build alters its rows: stored tables of other versions are not read.
FACT_RULES_VERSION = "1"

STANDARD_BUILD = BuildSpec(start_day=dt.date(2024, 3, 4), end_day=dt.date(2024, 4, 14))

STANDARD_EXPERIMENT = ExperimentSpec(
    test_ids=(55411, 55412),
    control_ids=(55410, 55413),
    start_day=dt.date(2024, 3, 4),
    end_day=dt.date(2024, 3, 24),
    num_splits=20,
)

# The same experiment restricted to home-region traffic over a longer span.
HOME_REGION_EXPERIMENT = ExperimentSpec(
    test_ids=(55411, 55412),
    control_ids=(55410,),
    start_day=dt.date(2024, 3, 4),
    end_day=dt.date(2024, 3, 27),
    num_splits=20,
    segment_geo_id=213,
)

# One week of one pair, folded into 50 splits.
FIFTY_SPLIT_EXPERIMENT = ExperimentSpec(
    test_ids=(55411,),
    control_ids=(55410,),
    start_day=dt.date(2024, 3, 4),
    end_day=dt.date(2024, 3, 10),
    num_splits=50,
)

# Days rebuilt by the partial-rebuild job.
REBUILD_START = dt.date(2024, 3, 11)
REBUILD_END = dt.date(2024, 3, 16)


def facts_from_logs(spark: SparkSession, data_dir: str, spec: BuildSpec = STANDARD_BUILD) -> DataFrame:
    """The fact table as one lazy plan over the four inputs."""
    return facts.build_click_facts(
        tables.scan_cart_events(spark, data_dir),
        tables.scan_click_events(spark, data_dir),
        tables.scan_order_lines(spark, data_dir),
        tables.scan_conversion_rates(spark, data_dir),
        spec,
    )


def input_version(spark: SparkSession, data_dir: str) -> str:
    """A key of the files behind the build's inputs: their paths, sizes and modification times."""
    names = ("cart_log", "click_log", "order_log", "conversion_rates")
    files = spark.read.format("binaryFile").load([f"{data_dir}/{name}.parquet" for name in names])
    state = files.select(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return "-".join(map(str, state))


def fact_version(
    spark: SparkSession, data_dir: str, spec: BuildSpec = STANDARD_BUILD, data_version: str | None = None
) -> str:
    """A key of everything that decides the facts: parameters, rules and the data itself.

    ``data_version`` names the state of the data; by default it is read from
    the input files, so new log rows always lead to a new fact table.
    """
    data = data_version if data_version is not None else input_version(spark, data_dir)
    return hashlib.md5(repr((spec, FACT_RULES_VERSION, data)).encode("utf-8")).hexdigest()[:12]


def fact_root(spark: SparkSession, data_dir: str) -> str:
    """Folder on shared storage for the fact tables of ``data_dir``."""
    return f"{shared_root(spark)}/{storage.dataset_key(data_dir)}/facts"


def write_facts(spark: SparkSession, data_dir: str, path: str, spec: BuildSpec) -> None:
    """Builds the facts and writes them to ``path``.

    Events are spread by day before their memberships are expanded, so each
    crosses the network once however many experiments it belongs to.
    """
    spark = expanding_session(spark)
    rows = facts.channel_rows(
        tables.scan_cart_events(spark, data_dir),
        tables.scan_click_events(spark, data_dir),
        tables.scan_order_lines(spark, data_dir),
        tables.scan_conversion_rates(spark, data_dir),
        spec,
    )
    expanded = facts.expand_facts(storage.spread_by_day(rows), spec.levels)
    storage.write_fact_table(expanded.withColumn("bucket_id", digits_to_int("test_bucket_id")), path)


def store_facts(
    spark: SparkSession, data_dir: str, spec: BuildSpec = STANDARD_BUILD, data_version: str | None = None
) -> str:
    """Builds the fact table of ``data_dir`` in a fresh folder, publishes it and returns its path.

    Jobs that still read an earlier build keep its files.
    """
    version, root = fact_version(spark, data_dir, spec, data_version), fact_root(spark, data_dir)
    path = f"{root}/{version}-{uuid.uuid4().hex[:12]}"
    write_facts(spark, data_dir, path, spec)
    storage.publish(spark, root, version, path)
    return path


def fact_table(
    spark: SparkSession, data_dir: str, spec: BuildSpec = STANDARD_BUILD, data_version: str | None = None
) -> DataFrame:
    """The stored fact table of ``data_dir``, built once for each state of the data.

    Jobs that read the facts go through here, so a report reads only the day
    partitions and buckets of its request instead of running the whole build.
    """
    if data_version is None:
        data_version = input_version(spark, data_dir)
    version = fact_version(spark, data_dir, spec, data_version)
    path = storage.published_path(spark, fact_root(spark, data_dir), version)
    path = path or store_facts(spark, data_dir, spec, data_version)
    return storage.read_fact_table(spark, path, levels=spec.levels)


def clean_carts(spark: SparkSession, data_dir: str, spec: BuildSpec = STANDARD_BUILD) -> DataFrame:
    return cleaning.clean_cart_events(tables.scan_cart_events(spark, data_dir), spec)


def clean_clicks(spark: SparkSession, data_dir: str, spec: BuildSpec = STANDARD_BUILD) -> DataFrame:
    return cleaning.clean_click_events(tables.scan_click_events(spark, data_dir), spec)


def valid_orders(spark: SparkSession, data_dir: str, spec: BuildSpec = STANDARD_BUILD) -> DataFrame:
    return cleaning.valid_order_lines(tables.scan_order_lines(spark, data_dir), spec)


def _codes(codes) -> str:
    return ", ".join(str(c) for c in codes)


def _event_cte(table: str, extra: str, spec: BuildSpec = STANDARD_BUILD) -> str:
    return f"""
  SELECT event_id, show_uid, day, pp, geo_id, price, test_buckets, ware_md5, block_id{extra}
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ware_md5, block_id ORDER BY event_id) AS rn
    FROM {table}
    WHERE day BETWEEN DATE '{spec.start_day}' AND DATE '{spec.end_day}'
      AND (filter_code IS NULL OR filter_code = 0)
      AND (state_code IS NULL OR state_code = 1)
      AND show_uid IS NOT NULL AND show_uid <> ''
      AND test_buckets IS NOT NULL AND test_buckets <> ''
  ) ranked
  WHERE rn = 1"""


def fact_build_ctes_sql(spec: BuildSpec) -> str:
    """DuckDB reference SQL of the fact build of ``spec``, as a list of named CTEs.

    The CTEs are clean_cart_events, clean_click_events, valid_order_lines,
    attribute_orders, lookup_conversion, channel_rows, fact_tokens and facts.
    """
    levels = spec.levels
    return f"""
clean_cart_events AS ({_event_cte("cart_log", "", spec)}
),
clean_click_events AS ({_event_cte("click_log", ", hid, cpa, CASE WHEN geo_id = 213 THEN 1 ELSE 0 END AS is_home_region", spec)}
),
valid_order_lines AS (
  SELECT order_id, line_no, show_uid, creation_day,
         CASE WHEN order_is_billed = 1 THEN 1 ELSE 0 END AS order_is_billed,
         CAST(CASE WHEN order_is_billed = 1 THEN item_revenue * 30 ELSE 0 END AS DECIMAL(21,2)) AS revenue_is_billed_rub
  FROM order_log
  WHERE creation_day BETWEEN DATE '{spec.start_day}' AND DATE '{spec.order_end_day}'
    AND NOT order_is_fake AND NOT buyer_is_fake AND NOT shop_is_fake
    AND show_uid IS NOT NULL AND show_uid <> ''
),
attribute_orders AS (
  SELECT c.event_id, c.show_uid, c.day, c.pp, c.geo_id,
         CAST(c.price * 0.3 AS DECIMAL(20,2)) AS click_price_rub, c.test_buckets,
         CASE WHEN o.order_id IS NOT NULL THEN 1 ELSE 0 END AS orders_num,
         CASE WHEN o.order_id IS NOT NULL THEN o.order_is_billed ELSE 0 END AS order_is_billed,
         CAST(CASE WHEN o.order_id IS NOT NULL THEN o.revenue_is_billed_rub ELSE 0 END AS DECIMAL(21,2))
           AS revenue_is_billed_rub
  FROM clean_cart_events c LEFT JOIN valid_order_lines o ON c.show_uid = o.show_uid
),
lookup_conversion AS (
  SELECT c.event_id, c.show_uid, c.day, c.pp, c.geo_id,
         CAST(c.price * 0.3 AS DECIMAL(20,2)) AS click_price_rub, c.test_buckets,
         CAST(r.aconv_b AS DECIMAL(18,8)) AS orders_num, c.hid
  FROM clean_click_events c LEFT JOIN conversion_rates r
    ON c.hid = r.hid AND c.cpa = r.cpa AND c.is_home_region = r.is_home_region
),
channel_rows AS (
  SELECT show_uid, 'cpa' AS click_type, day, pp, geo_id, click_price_rub,
         CAST(orders_num AS DECIMAL(18,8)) AS orders_num, order_is_billed, revenue_is_billed_rub, test_buckets
  FROM attribute_orders
  UNION ALL
  SELECT show_uid, 'cpc' AS click_type, day, pp, geo_id, click_price_rub, orders_num,
         CAST(NULL AS INTEGER) AS order_is_billed, CAST(NULL AS DECIMAL(21,2)) AS revenue_is_billed_rub, test_buckets
  FROM lookup_conversion
),
fact_tokens AS (
  SELECT *, unnest(string_split(test_buckets, ';')) AS token FROM channel_rows
),
facts AS (
  SELECT show_uid, click_type, day, pp, geo_id, click_price_rub, orders_num, order_is_billed,
         revenue_is_billed_rub,
         string_split(token, ',')[1] AS test_bucket_id,
         string_split(token, ',')[3] AS test_bucket_split_id,
         coalesce(pp IN ({_codes(levels["pp_do"])}), false) AS pp_do,
         coalesce(pp IN ({_codes(levels["pp_km"])}), false) AS pp_km,
         coalesce(pp IN ({_codes(levels["pp_market"])}), false) AS pp_market
  FROM fact_tokens
)"""


# The standard fact build as CTEs: the shared prefix of the reference SQL of
# every job that reads the facts.
FACT_BUILD_CTES_SQL = fact_build_ctes_sql(STANDARD_BUILD)


def digits_int_sql(column: str, type_name: str = "INTEGER") -> str:
    """DuckDB text of the integer value of a digits-only column, NULL otherwise."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]+') THEN TRY_CAST({column} AS {type_name}) END"


# Membership tokens of both clean logs (CTEs token_events, tokens and parsed), to
# follow FACT_BUILD_CTES_SQL: bucket_text and slot_text are the first and third
# ','-separated fields of each ';'-separated token.
MEMBERSHIP_TOKEN_CTES_SQL = """,
token_events AS (
  SELECT 'cpa' AS click_type, event_id, day, string_split(test_buckets, ';') AS pieces FROM clean_cart_events
  UNION ALL
  SELECT 'cpc' AS click_type, event_id, day, string_split(test_buckets, ';') AS pieces FROM clean_click_events
),
tokens AS (
  SELECT click_type, event_id, day, unnest(pieces) AS token, generate_subscripts(pieces, 1) - 1 AS token_pos
  FROM token_events
),
parsed AS (
  SELECT *, string_split(token, ',')[1] AS bucket_text, string_split(token, ',')[3] AS slot_text FROM tokens
)"""
