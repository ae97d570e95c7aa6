"""The fact table: one row per surviving event, join match and membership token.

Expansion into memberships happens last, after cleaning and joins, so one
surviving event keeps every membership it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlift import schemas
from armlift.config import LEVEL_NAMES, BuildSpec
from armlift.functions.columns import level_flag, split_fields
from armlift.operators import attribution, cleaning


def membership_tokens(df: DataFrame) -> DataFrame:
    """One row per ';'-separated token of ``test_buckets`` with its 0-based position.

    Nothing is trimmed and empty pieces (from a trailing or doubled ';') are
    tokens too. The bucket is the text before the first ',', the slot the
    third ','-separated field (NULL when the token has fewer fields).
    """
    exploded = df.select("*", F.posexplode(split_fields("test_buckets", ";")).alias("token_pos", "token"))
    fields = split_fields("token", ",")
    return exploded.withColumn("test_bucket_id", F.get(fields, 0)).withColumn(
        "test_bucket_split_id", F.get(fields, 2)
    )


def explode_buckets(cart_events: DataFrame, click_events: DataFrame) -> DataFrame:
    """Memberships of every clean event of both logs, one row per token."""
    events = cart_events.select(F.lit("cpa").alias("click_type"), "event_id", "test_buckets").unionByName(
        click_events.select(F.lit("cpc").alias("click_type"), "event_id", "test_buckets")
    )
    return membership_tokens(events).select(
        "click_type", "event_id", "token_pos", "test_bucket_id", "test_bucket_split_id"
    )


def with_placement_flags(df: DataFrame, levels: dict[str, tuple[int, ...]], pp: str = "pp") -> DataFrame:
    """Adds one never-NULL boolean per placement level."""
    return df.select("*", *[level_flag(pp, codes).alias(name) for name, codes in levels.items()])


def placement_flags(cart_log: DataFrame, click_log: DataFrame, levels: dict[str, tuple[int, ...]]) -> DataFrame:
    """The placement levels of every distinct placement code found in the logs."""
    codes = cart_log.select("pp").unionByName(click_log.select("pp")).distinct()
    return with_placement_flags(codes, levels)


def union_channels(cpa_rows: DataFrame, cpc_rows: DataFrame) -> DataFrame:
    """Stacks pay-per-action and pay-per-click rows on one typed schema.

    cpc rows have no billing: their billed flag and billed revenue are NULL.
    """
    common = ["show_uid", "day", "pp", "geo_id", "click_price_rub"]
    cpa = cpa_rows.select(
        F.lit("cpa").alias("click_type"),
        *common,
        F.col("orders_num").cast(schemas.ORDERS_NUM).alias("orders_num"),
        F.col("order_is_billed").cast("int").alias("order_is_billed"),
        F.col("revenue_is_billed_rub").cast(schemas.REVENUE_RUB).alias("revenue_is_billed_rub"),
        "test_buckets",
    )
    cpc = cpc_rows.select(
        F.lit("cpc").alias("click_type"),
        *common,
        F.col("orders_num").cast(schemas.ORDERS_NUM).alias("orders_num"),
        F.lit(None).cast("int").alias("order_is_billed"),
        F.lit(None).cast(schemas.REVENUE_RUB).alias("revenue_is_billed_rub"),
        "test_buckets",
    )
    return cpa.unionByName(cpc)


def expand_facts(rows: DataFrame, levels: dict[str, tuple[int, ...]]) -> DataFrame:
    """Expands channel rows into memberships and flags their placements, one column for each of ``levels``."""
    columns = [name for name in schemas.FACTS.fieldNames() if name not in LEVEL_NAMES]
    return with_placement_flags(membership_tokens(rows), levels).select(*columns, *levels)


def channel_rows(
    cart_log: DataFrame,
    click_log: DataFrame,
    order_log: DataFrame,
    conversion_rates: DataFrame,
    spec: BuildSpec,
) -> DataFrame:
    """The clean events of both logs with their orders, before memberships are expanded.

    Cart branch: clean, reduce, left-join valid order lines on the impression.
    Click branch: clean, reduce, left-join the broadcast conversion lookup.
    """
    carts = cleaning.clean_cart_events(cart_log, spec)
    clicks = cleaning.clean_click_events(click_log, spec)
    orders = cleaning.valid_order_lines(order_log, spec)
    cpa = attribution.attribute_orders(carts, orders, spec)
    cpc = attribution.lookup_conversion(clicks, conversion_rates, spec)
    return union_channels(cpa, cpc)


def build_click_facts(
    cart_log: DataFrame,
    click_log: DataFrame,
    order_log: DataFrame,
    conversion_rates: DataFrame,
    spec: BuildSpec,
) -> DataFrame:
    """The whole fact build as one lazy plan: channel rows, memberships and placement flags."""
    return expand_facts(channel_rows(cart_log, click_log, order_log, conversion_rates, spec), spec.levels)
