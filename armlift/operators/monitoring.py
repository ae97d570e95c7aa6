"""Monitoring views of the clean logs and the facts: daily, per region, per offer.

All of them are grouped aggregates (partial aggregation before the shuffle);
global totals are scalar subqueries inside the same plan, never values
fetched to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlift.config import BuildSpec
from armlift.functions.columns import checked_broadcast, digits_to_int, level_flag, split_fields
from armlift.functions.distributions import chi_square_p_value
from armlift.operators import attribution, metrics
from armlift.operators.event_counts import SLOTS, first_memberships
from armlift.operators.quality import REGISTRY_BROADCAST_MAX_ROWS, numeric_memberships


def daily_bucket_metrics(facts_df: DataFrame) -> DataFrame:
    """The ten experiment metrics per day and bucket at the widest placement level."""
    rows = facts_df.where(F.col("pp_market")).withColumn("test_bucket_id", metrics.bucket_id_column())
    rows = rows.where(F.col("test_bucket_id").isNotNull())
    return rows.groupBy("day", "test_bucket_id").agg(*metrics.cube_metric_columns())


def category_click_summary(click_rows: DataFrame) -> DataFrame:
    """Click spend and expected orders per category, from one lookup row per click that keeps ``hid``."""
    return click_rows.groupBy("hid").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum("click_price_rub").cast("decimal(30,2)").alias("price_total"),
        F.sum("orders_num").cast("decimal(28,8)").alias("expected_orders"),
        F.count_if(F.col("orders_num").isNull()).alias("clicks_without_rate"),
    )


def region_click_summary(
    click_events: DataFrame, cart_events: DataFrame, cpa_rows: DataFrame, spec: BuildSpec
) -> DataFrame:
    """Clean clicks, carts, click spend, attributed orders and billed revenue per region."""
    zero = F.lit(0)
    money = attribution.click_price_conversion("price", spec)
    clicks = click_events.select(
        "geo_id",
        F.lit(1).alias("_cpc"),
        zero.alias("_cpa"),
        money.alias("_money"),
        zero.alias("_orders"),
        F.lit(None).cast("decimal(21,2)").alias("_revenue"),
    )
    carts = cart_events.select(
        "geo_id",
        zero.alias("_cpc"),
        F.lit(1).alias("_cpa"),
        F.lit(None).cast("decimal(20,2)").alias("_money"),
        zero.alias("_orders"),
        F.lit(None).cast("decimal(21,2)").alias("_revenue"),
    )
    attributed = cpa_rows.select(
        "geo_id",
        zero.alias("_cpc"),
        zero.alias("_cpa"),
        F.lit(None).cast("decimal(20,2)").alias("_money"),
        (F.col("orders_num") == 1).cast("int").alias("_orders"),
        F.col("revenue_is_billed_rub").alias("_revenue"),
    )
    rows = clicks.unionByName(carts).unionByName(attributed)
    return rows.groupBy("geo_id").agg(
        F.coalesce(F.col("geo_id") == spec.home_geo_id, F.lit(False)).alias("is_home"),
        F.sum("_cpc").cast("long").alias("cpc_clicks"),
        F.sum("_cpa").cast("long").alias("cpa_clicks"),
        F.coalesce(F.sum("_money"), zero).cast("decimal(30,2)").alias("cpc_money"),
        F.sum("_orders").cast("long").alias("cpa_orders"),
        F.coalesce(F.sum("_revenue"), zero).cast("decimal(31,2)").alias("cpa_billed_revenue"),
    )


def placement_level_daily(cart_events: DataFrame, click_events: DataFrame, spec: BuildSpec) -> DataFrame:
    """Daily clean events and spend at each placement level, each event once."""
    events = cart_events.select("day", "pp", "price", F.lit("cpa").alias("click_type")).unionByName(
        click_events.select("day", "pp", "price", F.lit("cpc").alias("click_type"))
    )
    money = attribution.click_price_conversion("price", spec)
    aggs = []
    for name, codes in spec.levels.items():
        in_level = level_flag("pp", codes)
        aggs += [
            F.count_if(in_level & (F.col("click_type") == "cpc")).alias(f"{name}__cpc"),
            F.count_if(in_level & (F.col("click_type") == "cpa")).alias(f"{name}__cpa"),
            F.coalesce(F.sum(F.when(in_level, money)), F.lit(0)).cast("decimal(30,2)").alias(f"{name}__money"),
        ]
    per_day = events.groupBy("day").agg(*aggs)
    levels = F.array(
        *[
            F.struct(
                F.lit(name).alias("pplevel"),
                F.col(f"{name}__cpc").alias("cpc_clicks"),
                F.col(f"{name}__cpa").alias("cpa_clicks"),
                F.col(f"{name}__money").alias("money"),
            )
            for name in spec.levels
        ]
    )
    return per_day.select("day", F.inline(levels))


def order_attribution_rate(cart_events: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Share of clean cart events per day with a valid order line, and with a billed one."""
    per_uid = order_lines.groupBy("show_uid").agg(F.max("order_is_billed").alias("_billed"))
    joined = cart_events.select("day", "show_uid").join(per_uid, "show_uid", "left")
    n = F.count(F.lit(1))
    with_order = F.count_if(F.col("_billed").isNotNull())
    with_billed = F.count_if(F.col("_billed") == 1)
    return joined.groupBy("day").agg(
        n.alias("cart_events"),
        with_order.alias("with_order"),
        with_billed.alias("with_billed"),
        (with_order / n).alias("order_rate"),
        (with_billed / n).alias("billed_rate"),
    )


#: Groups that offers are ranked in before the best of all are.
OFFER_GROUPS = 256


def top_offers(click_events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` offers with the most clean clicks, with their share of all clean clicks.

    Offers are counted once, with a partial count in every map task. The best of each of
    many groups of offers go on, together with the groups' totals, and only they are ranked.
    """
    per_offer = click_events.groupBy("ware_md5").agg(
        F.count(F.lit(1)).alias("clicks"), F.coalesce(F.sum("price"), F.lit(0)).cast("long").alias("price_total")
    )
    order = (F.col("ware_md5").isNull(), F.col("clicks").desc(), F.col("ware_md5").asc())
    group = Window.partitionBy(F.pmod(F.xxhash64("ware_md5"), F.lit(OFFER_GROUPS)))
    best = per_offer.withColumns(
        {"_place": F.row_number().over(group.orderBy(*order)), "_clicks": F.sum("clicks").over(group)}
    ).where(F.col("_place") <= k)
    total = F.sum(F.when(F.col("_place") == 1, F.col("_clicks"))).over(Window.partitionBy())
    ranked = best.withColumns({"_total": total, "rank": F.row_number().over(Window.orderBy(*order)).cast("int")})
    return ranked.where((F.col("rank") <= k) & F.col("ware_md5").isNotNull()).select(
        "rank", "ware_md5", "clicks", (F.col("clicks") / F.col("_total")).alias("share"), "price_total"
    )


def slot_distribution(cart_events: DataFrame, click_events: DataFrame, registry: DataFrame) -> DataFrame:
    """Clean membership tokens per registry bucket and numeric slot, with the slot's share."""
    known = checked_broadcast(registry.select("bucket_id"), REGISTRY_BROADCAST_MAX_ROWS)
    tokens = numeric_memberships(cart_events, click_events).join(known, "bucket_id", "left_semi")
    tokens = tokens.withColumn("slot", digits_to_int("test_bucket_split_id", "long")).where(F.col("slot").isNotNull())
    per_slot = tokens.groupBy("bucket_id", "slot").agg(
        F.count_if(F.col("click_type") == "cpa").alias("cpa_tokens"),
        F.count_if(F.col("click_type") == "cpc").alias("cpc_tokens"),
    )
    bucket_total = F.sum(F.col("cpa_tokens") + F.col("cpc_tokens")).over(Window.partitionBy("bucket_id"))
    return per_slot.withColumn("share", (F.col("cpa_tokens") + F.col("cpc_tokens")) / bucket_total)


def bucket_overlap(cart_events: DataFrame, click_events: DataFrame, registry: DataFrame) -> DataFrame:
    """Clean events carrying buckets of two different experiments at once, per bucket pair.

    Events are first counted per distinct set of buckets they carry (a partial
    aggregate, so a set shared by a third of the traffic is combined map-side).
    Pairs are then formed once per distinct set, never per event, and weighted
    by the set's event count.
    """
    reg = checked_broadcast(registry.select("bucket_id", "experiment_id"), REGISTRY_BROADCAST_MAX_ROWS)
    events = cart_events.select("test_buckets").unionByName(click_events.select("test_buckets"))
    per_set = events.groupBy(F.array_sort(event_buckets()).alias("_set")).agg(F.count(F.lit(1)).alias("_events"))
    pairs = per_set.select("_set", "_events", F.explode("_set").alias("bucket_a")).select(
        "bucket_a", "_events", F.explode("_set").alias("bucket_b")
    )
    pairs = pairs.where(F.col("bucket_a") < F.col("bucket_b"))
    for side in ("a", "b"):
        pairs = pairs.join(reg.toDF(f"bucket_{side}", f"_experiment_{side}"), f"bucket_{side}")
    return (
        pairs.where(F.col("_experiment_a") != F.col("_experiment_b"))
        .groupBy("bucket_a", "bucket_b")
        .agg(F.sum("_events").cast("long").alias("events"))
    )


# Sample-ratio checks run on every experiment, so they flag at a stricter level than the report's tests.
SAMPLE_RATIO_ALPHA = 0.001


def sample_ratio_mismatch(
    cart_events: DataFrame, click_events: DataFrame, registry: DataFrame, alpha: float = SAMPLE_RATIO_ALPHA
) -> DataFrame:
    """Chi-square test of each experiment's observed traffic against its planned split.

    A bucket's traffic is the number of distinct clean events carrying it on
    the experiment's registered days; it is expected to be proportional to
    the bucket's ``traffic_share`` among the experiment's buckets. A
    registered bucket without events counts as zero, the strongest mismatch.
    Users are dealt to buckets and bring many events each, so events are not
    independent: ``dispersion`` measures how much more the counts vary between
    a bucket's slots than independent events would, and the p-value is that of
    ``chi_square / dispersion``. Everything after the first grouping is one row
    per bucket and slot. The statistic is NULL when a bucket expects no
    traffic, and the test needs two buckets.
    """
    reg = checked_broadcast(
        registry.select("experiment_id", "bucket_id", "traffic_share", "started", "ended"), REGISTRY_BROADCAST_MAX_ROWS
    )
    columns = ("day", "test_buckets")
    events = cart_events.select(*columns).unionByName(click_events.select(*columns))
    tokens = events.select("day", F.explode(first_memberships()).alias("membership")).select(
        "day", F.col("membership.bucket").alias("bucket_id"), digits_to_int("membership.slot_text", "long").alias("slot")
    )
    active = tokens.join(reg, "bucket_id").where(
        (F.col("day") >= F.col("started")) & (F.col("ended").isNull() | (F.col("day") <= F.col("ended")))
    )
    per_slot = active.groupBy("bucket_id", "slot").agg(F.count("*").alias("n"))
    in_slots = F.when(F.col("slot") < SLOTS, F.col("n"))
    observed = per_slot.groupBy("bucket_id").agg(
        F.sum("n").alias("observed"),
        F.coalesce(F.sum(in_slots), F.lit(0)).alias("_slotted"),
        F.coalesce(F.sum(in_slots * in_slots), F.lit(0)).alias("_squares"),
    )
    buckets = reg.join(observed, "bucket_id", "left").fillna(0, ["observed", "_slotted", "_squares"])
    variance = (F.col("_squares") - F.col("_slotted") * F.col("_slotted") / SLOTS) / (SLOTS - 1)
    w = Window.partitionBy("experiment_id")
    total = F.sum("observed").over(w)
    expected_share = F.try_divide(F.col("traffic_share"), F.sum("traffic_share").over(w))
    buckets = buckets.withColumns(
        {"expected_share": expected_share, "observed_share": F.try_divide(F.col("observed"), total)}
    ).withColumn("expected", total * F.col("expected_share"))
    term = F.when(F.col("expected") > 0, (F.col("observed") - F.col("expected")) ** 2 / F.col("expected"))
    all_defined = F.count(term).over(w) == F.count(F.lit(1)).over(w)
    buckets = buckets.withColumns(
        {
            "chi_square": F.when(all_defined, F.sum(term).over(w)),
            "df": (F.count(F.lit(1)).over(w) - 1).cast("int"),
            "dispersion": F.greatest(
                F.lit(1.0), F.try_divide(SLOTS * F.sum(variance).over(w), F.sum("_slotted").over(w))
            ),
        }
    ).withColumn("p_value", chi_square_p_value(F.col("chi_square") / F.col("dispersion"), "df"))
    return buckets.select(
        "experiment_id",
        "bucket_id",
        "traffic_share",
        F.col("observed").cast("long").alias("observed"),
        "expected",
        "observed_share",
        "expected_share",
        "chi_square",
        "dispersion",
        "df",
        "p_value",
        (F.col("p_value") < F.lit(alpha)).alias("mismatch"),
    )


def event_buckets(test_buckets: str = "test_buckets"):
    """Distinct integer buckets of one membership list (digits-only bucket text)."""
    tokens = split_fields(test_buckets, ";")
    ids = F.transform(tokens, lambda t: digits_to_int(F.get(F.split(t, ",", -1), 0)))
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))


def approx_price_quantiles(click_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quantiles per bucket, each event counted once per distinct bucket.

    ``percentile_approx`` keeps a mergeable sketch per bucket, so a bucket
    holding a third of the clicks is summarised map-side; with the default
    accuracy the rank error stays below 1/10000 of the bucket's events.
    """
    rows = click_events.where(F.col("price").isNotNull()).select(
        "price", F.explode(event_buckets()).alias("test_bucket_id")
    )
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("test_bucket_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "test_bucket_id",
        "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_distinct_impressions(facts_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct impressions per day and bucket of the facts."""
    rows = facts_df.withColumn("test_bucket_id", metrics.bucket_id_column()).where(
        F.col("test_bucket_id").isNotNull()
    )
    return rows.groupBy("day", "test_bucket_id").agg(
        F.approx_count_distinct("show_uid", rsd).cast("double").alias("impressions")
    )
