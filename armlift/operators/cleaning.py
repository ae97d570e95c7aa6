"""Cleaning of the event logs and the order lines.

An event survives when its day is in the build range, it is not fraud, not
staff activity, and both its impression id and membership list are filled.
Survivors are then reduced to one row per offer and page block: the smallest
event_id. Filters run before the reduction, so a rejected row never displaces
a clean one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlift.config import BuildSpec
from armlift.functions.columns import not_blank

EVENT_COLUMNS = (
    "event_id",
    "show_uid",
    "day",
    "pp",
    "geo_id",
    "price",
    "test_buckets",
    "ware_md5",
    "block_id",
)
DEDUP_KEYS = ("ware_md5", "block_id")


def day_range_filter(df: DataFrame, start: dt.date, end: dt.date, column: str = "day") -> DataFrame:
    """Keeps rows whose day lies in [start, end]."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def fraud_filter(events: DataFrame) -> DataFrame:
    """Keeps anti-fraud code 0 or NULL (written without coalesce so it reaches the scan)."""
    return events.where(F.col("filter_code").isNull() | (F.col("filter_code") == 0))


def staff_filter(events: DataFrame) -> DataFrame:
    """Drops staff and test activity: keeps state 1 or NULL."""
    return events.where(F.col("state_code").isNull() | (F.col("state_code") == 1))


def nonblank_filter(df: DataFrame, *columns: str) -> DataFrame:
    """Drops rows where any of ``columns`` is NULL or empty; does not trim."""
    for c in columns:
        df = df.where(not_blank(c))
    return df


def _first_rows(events: DataFrame, keys, order_by: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(order_by))
    return events.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_events(events: DataFrame, keys=DEDUP_KEYS, order_by: str = "event_id") -> DataFrame:
    """One row per ``keys`` (NULL equal to NULL): the row with the smallest ``order_by``.

    Few rows share a filled key, so these are dealt out by key first and sorted
    in the parts that gives: sorting whole log files would outgrow memory.
    All rows without an offer or block can share one key. Of these, Spark
    forwards at most one row per key and map task (a partial group limit of
    ``row_number() == 1``), which keeps them from piling up in a single reducer.
    """
    filled = reduce(and_, (F.col(key).isNotNull() for key in keys))
    spread = events.where(filled).repartition(*keys)
    return _first_rows(spread, keys, order_by).unionByName(_first_rows(events.where(~filled), keys, order_by))


def passes_checks(events: DataFrame, spec: BuildSpec) -> DataFrame:
    """Rows that pass the day, fraud, staff and id checks (before the reduction)."""
    df = day_range_filter(events, spec.start_day, spec.end_day)
    df = fraud_filter(staff_filter(df))
    return nonblank_filter(df, "show_uid", "test_buckets")


def clean_cart_events(carts: DataFrame, spec: BuildSpec) -> DataFrame:
    """Clean cart (pay-per-action) events, one per offer and page block."""
    return dedup_events(passes_checks(carts, spec)).select(*EVENT_COLUMNS)


def home_region_flag(geo_id: str = "geo_id", home_geo_id: int = 213):
    """1 for the home region, 0 otherwise (NULL included)."""
    return F.col(geo_id).eqNullSafe(F.lit(home_geo_id)).cast("int")


def clean_click_events(clicks: DataFrame, spec: BuildSpec) -> DataFrame:
    """Clean pay-per-click events with category, offer flag and home-region flag."""
    return (
        dedup_events(passes_checks(clicks, spec))
        .select(*EVENT_COLUMNS, "hid", "cpa")
        .withColumn("is_home_region", home_region_flag(home_geo_id=spec.home_geo_id))
    )


def order_window_filter(orders: DataFrame, spec: BuildSpec) -> DataFrame:
    """Orders created from the first event day through the last plus the lag."""
    return day_range_filter(orders, spec.start_day, spec.order_end_day, "creation_day")


def fake_order_filter(orders: DataFrame) -> DataFrame:
    """Keeps lines whose three fake flags are all false; a NULL flag drops the line."""
    return orders.where(~F.col("order_is_fake") & ~F.col("buyer_is_fake") & ~F.col("shop_is_fake"))


def billed_order_measures(orders: DataFrame, spec: BuildSpec) -> DataFrame:
    """Billed flag (only source value 1 counts) and billed revenue in local currency."""
    billed = F.col("order_is_billed") == 1
    return orders.withColumn(
        "revenue_is_billed_rub",
        F.when(billed, F.col("item_revenue") * F.lit(spec.exchange_rate)).otherwise(F.lit(0)).cast("decimal(21,2)"),
    ).withColumn("order_is_billed", F.when(billed, F.lit(1)).otherwise(F.lit(0)))


def valid_order_lines(orders: DataFrame, spec: BuildSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Order lines that may be attributed to cart events; repeated lines stay repeated.

    The columns ``extra`` are kept too.
    """
    df = nonblank_filter(fake_order_filter(order_window_filter(orders, spec)), "show_uid")
    return billed_order_measures(df, spec).select(
        "order_id", "line_no", "show_uid", "creation_day", "order_is_billed", "revenue_is_billed_rub", *extra
    )
