"""Declared schemas of the inputs and results. Inputs are never read with inference."""

from __future__ import annotations

from pyspark.sql import types as T

_EVENT_FIELDS = [
    T.StructField("event_id", T.LongType(), False),
    T.StructField("show_uid", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("pp", T.IntegerType()),
    T.StructField("geo_id", T.IntegerType()),
    T.StructField("price", T.LongType()),
    T.StructField("test_buckets", T.StringType()),
    T.StructField("ware_md5", T.StringType()),
    T.StructField("block_id", T.StringType()),
    T.StructField("filter_code", T.IntegerType()),
    T.StructField("state_code", T.IntegerType()),
]

CART_LOG = T.StructType(_EVENT_FIELDS + [T.StructField("arrived_at", T.TimestampType())])

CLICK_LOG = T.StructType(
    _EVENT_FIELDS
    + [
        T.StructField("hid", T.IntegerType()),
        T.StructField("cpa", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

ORDER_LOG = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("show_uid", T.StringType()),
        T.StructField("creation_day", T.DateType()),
        T.StructField("order_is_billed", T.IntegerType()),
        T.StructField("item_revenue", T.DecimalType(18, 2)),
        T.StructField("order_is_fake", T.BooleanType()),
        T.StructField("buyer_is_fake", T.BooleanType()),
        T.StructField("shop_is_fake", T.BooleanType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

CONVERSION_RATES = T.StructType(
    [
        T.StructField("hid", T.IntegerType()),
        T.StructField("is_home_region", T.IntegerType()),
        T.StructField("cpa", T.IntegerType()),
        T.StructField("aconv_b", T.DecimalType(18, 8)),
    ]
)

CONVERSION_RATE_HISTORY = T.StructType(
    [
        T.StructField("rate_id", T.LongType()),
        T.StructField("hid", T.LongType()),
        T.StructField("is_home_region", T.LongType()),
        T.StructField("cpa", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("aconv_b", T.DecimalType(18, 8)),
    ]
)

EXPERIMENT_REGISTRY = T.StructType(
    [
        T.StructField("bucket_id", T.IntegerType()),
        T.StructField("experiment_id", T.IntegerType()),
        T.StructField("role", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("traffic_share", T.DoubleType()),
        T.StructField("started", T.DateType()),
        T.StructField("ended", T.DateType()),
    ]
)

ANALYSIS_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.IntegerType()),
        T.StructField("test_ids", T.ArrayType(T.IntegerType())),
        T.StructField("control_ids", T.ArrayType(T.IntegerType())),
        T.StructField("start_day", T.DateType()),
        T.StructField("end_day", T.DateType()),
        T.StructField("num_splits", T.IntegerType()),
        T.StructField("segment_geo_id", T.IntegerType()),
    ]
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "cart_log": CART_LOG,
    "click_log": CLICK_LOG,
    "order_log": ORDER_LOG,
    "conversion_rates": CONVERSION_RATES,
    "conversion_rate_history": CONVERSION_RATE_HISTORY,
    "experiment_registry": EXPERIMENT_REGISTRY,
    "analysis_requests": ANALYSIS_REQUESTS,
}

# Money and count types of the derived tables.
PRICE_RUB = T.DecimalType(20, 2)
REVENUE_RUB = T.DecimalType(21, 2)
ORDERS_NUM = T.DecimalType(18, 8)
SAMPLE_VALUE = T.DecimalType(38, 8)

FACTS = T.StructType(
    [
        T.StructField("show_uid", T.StringType()),
        T.StructField("click_type", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("pp", T.IntegerType()),
        T.StructField("geo_id", T.IntegerType()),
        T.StructField("click_price_rub", PRICE_RUB),
        T.StructField("orders_num", ORDERS_NUM),
        T.StructField("order_is_billed", T.IntegerType()),
        T.StructField("revenue_is_billed_rub", REVENUE_RUB),
        T.StructField("test_bucket_id", T.StringType()),
        T.StructField("test_bucket_split_id", T.StringType()),
        T.StructField("pp_do", T.BooleanType()),
        T.StructField("pp_km", T.BooleanType()),
        T.StructField("pp_market", T.BooleanType()),
    ]
)

# The fact table as stored: the bucket as an integer too, NULL unless it is digits only.
STORED_FACTS = T.StructType([*FACTS.fields, T.StructField("bucket_id", T.IntegerType())])

# Result types of the ten metrics of a cube cell.
METRIC_TYPES: dict[str, T.DataType] = {
    "cpc_clicks_num": T.LongType(),
    "cpa_clicks_num": T.LongType(),
    "cpc_clicks_price": T.DecimalType(30, 2),
    "cpc_orders_num": T.DecimalType(28, 8),
    "cpa_orders_num": T.LongType(),
    "cpa_order_is_billed_num": T.LongType(),
    "cpa_order_is_billed_revenue": T.DecimalType(31, 2),
    "all_clicks_num": T.LongType(),
    "all_money": T.DecimalType(32, 2),
    "all_orders": T.DecimalType(28, 8),
}

REPORT = T.StructType(
    [
        T.StructField("pplevel", T.StringType()),
        T.StructField("control_id", T.IntegerType()),
        T.StructField("test_id", T.IntegerType()),
        T.StructField("param", T.StringType()),
        T.StructField("control_mean", T.DoubleType()),
        T.StructField("test_mean", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("p_value_tt", T.DoubleType()),
        T.StructField("p_value_mw", T.DoubleType()),
        T.StructField("stat_significant_tt", T.BooleanType()),
        T.StructField("stat_significant_mw", T.BooleanType()),
    ]
)
