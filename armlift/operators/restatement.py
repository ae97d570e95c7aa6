"""How the totals of a request change while late rows still land.

A build over the rows that had landed by some day keeps other events than a later one:
a late row may take the place of an event kept before, or bring an order to it. Instead
of building the facts again for every day, each event gets the days on which it is
kept. Entering, receiving an order and being displaced are changes of the totals with a
date, and the totals as of any day are the sum of the changes up to then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armlift.config import BuildSpec
from armlift.functions.columns import checked_broadcast
from armlift.operators import attribution, cleaning, facts, metrics
from armlift.operators.attribution import LOOKUP_KEYS, RATES_BROADCAST_MAX_ROWS
from armlift.operators.event_counts import memberships

_DAY_MICROS = 86_400_000_000
TOTALS = {"all_clicks_num": "long", "all_money": "decimal(32,2)", "all_orders": "decimal(28,8)"}
EVENT = ("day", "pp", "geo_id", "click_price_rub", "test_buckets")


def landed_on() -> Column:
    """The UTC day on which a row arrived; it exists in every state after that day."""
    days = F.floor(F.unix_micros("arrived_at") / F.lit(_DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def kept_events(log: DataFrame, spec: BuildSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """The events that a build keeps on some day, with the first day (``since``) and the day they go (``until``).

    Of the rows of an offer and block that land on one day only the one with the
    smallest event_id can ever be kept, so each map task sends at most one row per
    key and day. It stays until a smaller one lands.
    """
    rows = cleaning.passes_checks(log, spec).withColumn("since", landed_on())
    rows = rows.withColumn("click_price_rub", attribution.click_price_conversion("price", spec))
    event = F.struct("event_id", "show_uid", *EVENT, *extra)
    keys = list(cleaning.DEDUP_KEYS)
    daily = rows.groupBy(*keys, "since").agg(F.min_by(event, "event_id").alias("event"))
    landing = Window.partitionBy(*keys).orderBy("since")
    smallest = F.min("event.event_id").over(landing.rowsBetween(Window.unboundedPreceding, -1))
    daily = daily.withColumn("smallest", smallest)
    kept = daily.where(F.col("smallest").isNull() | (F.col("event.event_id") < F.col("smallest")))
    return kept.withColumn("until", F.lead("since").over(landing)).select("since", "until", "event.*")


def _changes(rows: DataFrame, first: Column, clicks: Column, money: Column, orders: Column) -> DataFrame:
    """The given amounts as a change on day ``first``, taken back on the day the event goes."""
    enters = F.struct(first.alias("on"), F.lit(1).alias("sign"))
    goes = F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("on"), F.lit(-1).alias("sign")))
    rows = rows.where(F.col("until").isNull() | (first < F.col("until")))
    rows = rows.withColumn("change", F.explode(F.array_compact(F.array(enters, goes))))

    def signed(amount: Column, kind: str) -> Column:
        amount = F.coalesce(amount, F.lit(0)).cast(kind)
        return F.when(F.col("change.sign") < 0, -amount).otherwise(amount)

    return rows.select(
        "day",
        "pp",
        "geo_id",
        "test_buckets",
        F.col("change.on").alias("on"),
        *(signed(amount, kind).alias(name) for (name, kind), amount in zip(TOTALS.items(), (clicks, money, orders))),
    )


def cart_changes(carts: DataFrame, orders: DataFrame, spec: BuildSpec) -> DataFrame:
    """Dated changes of the cart events: one row each, and one more for every order line after the first."""
    kept = kept_events(carts, spec)
    price = F.col("click_price_rub")
    entered = _changes(kept, F.col("since"), F.lit(1), price, F.lit(0))
    lines = cleaning.valid_order_lines(orders.withColumn("landed", landed_on()), spec, ("landed",))
    daily = lines.groupBy("show_uid", "landed").agg(
        F.count("*").alias("lines"), F.sum("revenue_is_billed_rub").alias("revenue")
    )
    first = F.min("landed").over(Window.partitionBy("show_uid"))
    # an event has a row without any order, so its first line adds none
    daily = daily.withColumn("more", F.col("lines") - F.when(F.col("landed") == first, 1).otherwise(0))
    ordered = kept.join(daily, "show_uid")
    money = F.coalesce(price * F.col("more"), F.lit(0)) + F.coalesce("revenue", F.lit(0))
    both_there = F.greatest("since", "landed")
    return entered.unionByName(_changes(ordered, both_there, F.col("more"), money, F.col("lines")))


def click_changes(clicks: DataFrame, rates: DataFrame, spec: BuildSpec) -> DataFrame:
    """Dated changes of the pay-per-click events, one row for each conversion rate of their key."""
    kept = kept_events(clicks, spec, ("hid", "cpa")).withColumn(
        "is_home_region", cleaning.home_region_flag(home_geo_id=spec.home_geo_id)
    )
    lookup = rates.groupBy(*LOOKUP_KEYS).agg(F.count("*").alias("rates"), F.sum("aconv_b").alias("rate"))
    rated = kept.join(checked_broadcast(lookup, RATES_BROADCAST_MAX_ROWS), list(LOOKUP_KEYS), "left")
    rows = F.coalesce("rates", F.lit(1))
    return _changes(rated, F.col("since"), rows, F.col("click_price_rub") * rows, F.col("rate"))


def report_restatement(
    carts: DataFrame, clicks: DataFrame, orders: DataFrame, rates: DataFrame, requests: DataFrame, spec: BuildSpec
) -> DataFrame:
    """Totals of each request's buckets as they stood after its last day, and whenever they changed later.

    ``lag_days`` counts the days after the request's last day; 0 is the state at the end
    of that day. There is a row for 0 and for each later lag at which a total differs
    from the day before; the last row of a bucket is ``settled`` and holds the totals over
    all rows. All logs are read once, however late the last row landed.
    """
    changes = cart_changes(carts, orders, spec).unionByName(click_changes(clicks, rates, spec))
    rows = facts.with_placement_flags(changes, spec.levels).withColumns(
        {"bucket_id": F.explode(F.transform(memberships(), lambda m: m["bucket"])), "test_bucket_split_id": F.lit(None).cast("string")}
    )
    keys = ["request_id", "test_bucket_id"]
    lag = F.greatest(F.datediff("on", "_end"), F.lit(0)).alias("lag_days")
    changed = metrics.tag_requests(rows, requests).groupBy(*keys, lag).agg(*(F.sum(name).alias(name) for name in TOTALS))
    buckets = F.explode(F.array_distinct(F.array_compact(F.concat("test_ids", "control_ids"))))
    start = requests.select("request_id", buckets.alias("test_bucket_id"), F.lit(0).alias("lag_days"))
    found = start.join(changed, [*keys, "lag_days"], "left").unionByName(changed.where("lag_days > 0"))
    differs = F.col("lag_days") == 0
    for name in TOTALS:
        differs = differs | (F.col(name) != 0)
    found = found.where(differs)
    so_far = Window.partitionBy(*keys).orderBy("lag_days")
    return found.select(
        *(F.col(name).cast("int").alias(name) for name in (*keys, "lag_days")),
        *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(kind).alias(name) for name, kind in TOTALS.items()),
        F.lead("lag_days").over(so_far).isNull().alias("settled"),
    )
