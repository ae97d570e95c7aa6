"""Attach real orders to cart events and expected orders to clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlift.config import BuildSpec
from armlift.functions.columns import checked_broadcast

# The conversion-rate lookup is broadcast only while it stays below this many rows.
RATES_BROADCAST_MAX_ROWS = 2_000_000

LOOKUP_KEYS = ("hid", "cpa", "is_home_region")


def click_price_conversion(price: str, spec: BuildSpec):
    """Price in hundredths converted to local currency: price / 100 * rate, exactly."""
    return (F.col(price).cast("decimal(20,0)") * F.lit(spec.price_factor)).cast("decimal(20,2)")


def attribute_orders(
    carts: DataFrame, orders: DataFrame, spec: BuildSpec, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Each clean cart event joined to every valid order line of its impression.

    A left equi-join on show_uid: an event with k lines gives k rows (many to
    many), an event without lines gives one row with zero orders.
    ``extra_columns`` of the cart event are kept too.
    """
    lines = orders.select(
        "show_uid",
        F.lit(True).alias("_matched"),
        F.col("order_is_billed").alias("_billed"),
        F.col("revenue_is_billed_rub").alias("_revenue"),
    )
    matched = F.col("_matched").isNotNull()
    return carts.join(lines, "show_uid", "left").select(
        "event_id",
        "show_uid",
        "day",
        "pp",
        "geo_id",
        click_price_conversion("price", spec).alias("click_price_rub"),
        "test_buckets",
        F.when(matched, F.lit(1)).otherwise(F.lit(0)).alias("orders_num"),
        F.when(matched, F.col("_billed")).otherwise(F.lit(0)).alias("order_is_billed"),
        F.when(matched, F.col("_revenue")).otherwise(F.lit(0)).cast("decimal(21,2)").alias("revenue_is_billed_rub"),
        *extra_columns,
    )


def lookup_conversion(
    clicks: DataFrame, rates: DataFrame, spec: BuildSpec, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Each clean click with its expected orders from the conversion-rate lookup.

    A left equi-join on (hid, cpa, home flag). The lookup has a fixed size, so
    it is broadcast behind a row-count check; a key present twice gives two
    rows. NULL keys never match. ``extra_columns`` of the click are kept too.
    """
    lookup = checked_broadcast(rates.select(*LOOKUP_KEYS, "aconv_b"), RATES_BROADCAST_MAX_ROWS)
    return clicks.join(lookup, list(LOOKUP_KEYS), "left").select(
        "event_id",
        "show_uid",
        "day",
        "pp",
        "geo_id",
        click_price_conversion("price", spec).alias("click_price_rub"),
        "test_buckets",
        F.col("aconv_b").cast("decimal(18,8)").alias("orders_num"),
        *extra_columns,
    )


def estimate_conversion_rates(clicks: DataFrame, attributed_carts: DataFrame, spec: BuildSpec) -> DataFrame:
    """Expected orders per click by category, home flag and offer flag, from the logs.

    Clicks and order lines share no impression: orders reach the logs only
    through cart events, which carry the offer but not its category. So each
    offer's conversion in a region is estimated as its attributed order
    lines over its clean clicks there, and a key's rate is the click-weighted
    average of the rates of the offers clicked under it:

        rate(key) = sum over offers of orders(offer) * clicks(offer, key) / clicks(offer)
                    divided by clicks(key)

    Both sides are aggregated per offer before they meet, so the join holds
    one row per offer, region and key and a hot offer costs a few hundred
    rows. Clicks without a category or offer flag, and rows without an offer,
    cannot be placed and are left out.
    """
    home = "is_home_region"
    offer_keys = ["ware_md5", home]
    per_key = (
        clicks.where(F.col("ware_md5").isNotNull() & F.col("hid").isNotNull() & F.col("cpa").isNotNull())
        .groupBy(*offer_keys, "hid", "cpa")
        .agg(F.count(F.lit(1)).alias("key_clicks"))
    )
    per_offer = per_key.groupBy(*offer_keys).agg(F.sum("key_clicks").alias("offer_clicks"))
    orders = (
        attributed_carts.where(F.col("ware_md5").isNotNull())
        .withColumn(home, F.col("geo_id").eqNullSafe(F.lit(spec.home_geo_id)).cast("int"))
        .groupBy(*offer_keys)
        .agg(F.sum("orders_num").alias("offer_orders"))
    )
    joined = per_key.join(per_offer, offer_keys).join(orders, offer_keys, "left")
    share = F.coalesce(F.col("offer_orders"), F.lit(0)).cast("double") * F.col("key_clicks") / F.col("offer_clicks")
    out = joined.groupBy("hid", home, "cpa").agg(
        F.sum("key_clicks").alias("clicks"),
        F.count(F.lit(1)).alias("offers"),
        F.sum(share).alias("orders"),
    )
    return out.select(
        "hid",
        home,
        "cpa",
        "clicks",
        "offers",
        "orders",
        (F.col("orders") / F.col("clicks")).cast("decimal(18,8)").alias("aconv_b"),
    )


def conversion_rate_drift(estimates: DataFrame, rates: DataFrame) -> DataFrame:
    """Logged conversion rates next to the rates re-estimated from the logs, per lookup key.

    The logged side is the rate a click of the key is credited with by the
    fact build: the sum of the key's non-NULL rates, since every duplicated
    lookup row gives the click one more row. Keys seen on one side only are
    kept, with NULL for the other side. Both inputs hold one row per key
    after the first grouping, so the join is between two small tables.
    """
    logged = rates.groupBy(*LOOKUP_KEYS).agg(
        F.count(F.lit(1)).alias("logged_rows"),
        F.sum("aconv_b").cast("decimal(28,8)").alias("logged_rate"),
    )
    est = estimates.select(
        *LOOKUP_KEYS, "clicks", F.col("aconv_b").alias("estimated_rate")
    )
    joined = logged.join(est, list(LOOKUP_KEYS), "full")
    return joined.select(
        "hid",
        "is_home_region",
        "cpa",
        F.coalesce("logged_rows", F.lit(0)).cast("long").alias("logged_rows"),
        "logged_rate",
        "estimated_rate",
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
        (F.col("estimated_rate").cast("double") - F.col("logged_rate").cast("double")).alias("drift"),
    )
