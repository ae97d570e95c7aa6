"""Reports over events instead of fact rows: each event counts once per bucket.

Fact rows multiply with order lines, repeated conversion rates and repeated
membership tokens. The operators here read the memberships inside each clean
event, so none of these changes a count, and no shuffle is needed before the
first grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armlift import schemas
from armlift.config import BuildSpec
from armlift.functions.columns import checked_broadcast, digits_to_int, split_fields
from armlift.functions.distributions import chi_square_p_value
from armlift.operators import attribution, facts, metrics, report, stats
from armlift.operators.attribution import LOOKUP_KEYS, RATES_BROADCAST_MAX_ROWS
from armlift.operators.quality import REGISTRY_BROADCAST_MAX_ROWS

SINGLE_COUNT_METRICS = ("cpc_clicks_num", "cpa_clicks_num", "cpc_clicks_price", "all_clicks_num")
#: Slots that each bucket's users are dealt to.
SLOTS = 100


def memberships(test_buckets: str | Column = "test_buckets") -> Column:
    """Array of (bucket, slot_text) of an event's tokens whose bucket is digits only."""

    def token(text: Column) -> Column:
        fields = F.split(text, ",", -1)
        return F.struct(digits_to_int(F.get(fields, 0)).alias("bucket"), F.get(fields, 2).alias("slot_text"))

    return F.filter(F.transform(split_fields(test_buckets, ";"), token), lambda m: m["bucket"].isNotNull())


def first_memberships(test_buckets: str | Column = "test_buckets") -> Column:
    """The first membership of every distinct bucket of an event, by ascending bucket.

    The memberships are sorted by bucket and position, and each one is compared
    with the one before it, so the work hardly grows faster than the list.
    """
    placed = F.transform(
        memberships(test_buckets),
        lambda m, place: F.struct(m["bucket"].alias("bucket"), place.alias("place"), m["slot_text"].alias("slot_text")),
    )
    ordered = F.sort_array(placed)
    before = F.concat(F.array(F.lit(None)), F.transform(ordered, lambda m: m["bucket"]))

    def first(m: Column, bucket: Column) -> Column:
        return F.when(m.isNotNull() & ~m["bucket"].eqNullSafe(bucket), F.struct(m["bucket"], m["slot_text"]))

    return F.array_compact(F.zip_with(ordered, before, first))


def clean_events(carts: DataFrame, clicks: DataFrame) -> DataFrame:
    """The clean events of both logs with their click type."""
    columns = ("day", "pp", "geo_id", "price", "test_buckets")
    return carts.select(F.lit("cpa").alias("click_type"), *columns).unionByName(
        clicks.select(F.lit("cpc").alias("click_type"), *columns)
    )


ORDER_MEASURES = ("orders_num", "order_is_billed", "revenue_is_billed_rub")


def event_rows(events: DataFrame, spec: BuildSpec) -> DataFrame:
    """One row per event and distinct bucket, in the form of fact rows.

    An event's slot in a bucket is that of the bucket's first token. Order measures
    that the events do not carry are NULL.
    """
    types = {field.name: field.dataType for field in schemas.FACTS.fields}
    rows = events.select("*", F.explode(first_memberships()).alias("membership")).withColumns(
        {
            "test_bucket_id": F.col("membership.bucket").cast("string"),
            "test_bucket_split_id": F.col("membership.slot_text"),
            "bucket_id": F.col("membership.bucket"),
            "click_price_rub": attribution.click_price_conversion("price", spec),
            **{c: F.lit(None).cast(types[c]) for c in ORDER_MEASURES if c not in events.columns},
        }
    )
    return facts.with_placement_flags(rows, spec.levels)


def event_report(events: DataFrame, requests: DataFrame, spec: BuildSpec, metric_names: tuple[str, ...]) -> DataFrame:
    """Every request's report on some metrics, each event counted once per bucket."""
    cubes = metrics.request_cubes(event_rows(events, spec), requests)
    samples = report.samples_long(cubes).where(F.col("param").isin(*metric_names))
    grid = stats.comparison_grid(requests, report.KEYS, metrics=metric_names)
    return stats.experiment_report(samples, grid, report.KEYS).select("request_id", *report.REPORT_COLUMNS)


def single_count_report(events: DataFrame, requests: DataFrame, spec: BuildSpec) -> DataFrame:
    """The click part of every request's report, each event counted once per bucket."""
    return event_report(events, requests, spec, SINGLE_COUNT_METRICS)


CREDITED_METRICS = ("cpa_orders_num", "cpa_order_is_billed_num", "cpa_order_is_billed_revenue")


def credit_order_lines(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order line with the one cart event it is credited to, or NULL.

    That is the event of the same impression with the latest day up to the line's
    creation day; of several, the one with the largest event_id. Only one event per
    impression and day can be it, so each impression is reduced to a short list of days
    before the lines look theirs up: a common impression costs no range join.
    """
    daily = carts.groupBy("show_uid", "day").agg(F.max("event_id").alias("event_id"))
    days = daily.groupBy("show_uid").agg(F.sort_array(F.collect_list(F.struct("day", "event_id"))).alias("_days"))
    lines = orders.dropDuplicates(["order_id", "line_no"]).join(days, "show_uid", "left")
    before = F.filter("_days", lambda event: event["day"] <= F.col("creation_day"))
    return lines.withColumn("event_id", F.get(before, F.size(before) - 1)["event_id"]).drop("_days")


def credited_order_report(
    carts: DataFrame, clicks: DataFrame, credited: DataFrame, requests: DataFrame, spec: BuildSpec
) -> DataFrame:
    """The order part of every request's report, each order line counted for one event only."""
    sums = credited.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count("*").alias("lines"),
        F.sum("order_is_billed").alias("billed"),
        F.sum("revenue_is_billed_rub").alias("revenue"),
    )
    columns = ("day", "pp", "geo_id", "price", "test_buckets")

    def measured(click_type: str, rows: DataFrame, *measures: str | Column) -> DataFrame:
        filled = (F.coalesce(m, F.lit(0)).alias(name) for name, m in zip(ORDER_MEASURES, measures))
        return rows.select(F.lit(click_type).alias("click_type"), *columns, *filled)

    zero = F.lit(0)
    events = measured("cpa", carts.join(sums, "event_id", "left"), "lines", "billed", "revenue")
    return event_report(
        events.unionByName(measured("cpc", clicks, zero, zero, zero)), requests, spec, CREDITED_METRICS
    )


def dated_expected_orders(clicks: DataFrame, history: DataFrame) -> DataFrame:
    """Expected orders per day and bucket, each click valued at the rate in force on its day.

    A published rate holds until the key's next ``valid_from``; of several
    with the same first day the one published last counts. A withdrawn rate
    (NULL) leaves its clicks unrated.
    """
    latest = history.groupBy(*LOOKUP_KEYS, "valid_from").agg(F.max_by("aconv_b", "rate_id").alias("aconv_b"))
    until = F.lead("valid_from").over(Window.partitionBy(*LOOKUP_KEYS).orderBy("valid_from"))
    rates = latest.select(
        *(F.col(key).alias(f"_{key}") for key in LOOKUP_KEYS), "valid_from", until.alias("_until"), "aconv_b"
    )
    rates = checked_broadcast(rates, RATES_BROADCAST_MAX_ROWS)
    same = [F.col(key) == F.col(f"_{key}") for key in LOOKUP_KEYS]
    in_force = (F.col("day") >= F.col("valid_from")) & (F.col("_until").isNull() | (F.col("day") < F.col("_until")))
    rated = clicks.join(rates, [*same, in_force], "left")
    buckets = F.array_distinct(F.transform(memberships(), lambda m: m["bucket"]))
    return (
        rated.select("day", "aconv_b", F.explode(buckets).alias("test_bucket_id"))
        .groupBy("day", "test_bucket_id")
        .agg(
            F.count("*").alias("clicks"),
            F.count_if(F.col("aconv_b").isNull()).alias("unrated_clicks"),
            F.sum("aconv_b").cast("decimal(28,8)").alias("expected_orders"),
        )
    )


def request_sample_ratio(events: DataFrame, requests: DataFrame, registry: DataFrame, spec: BuildSpec) -> DataFrame:
    """Whether the traffic of each request splits between its buckets as planned.

    Users, not events, are dealt to buckets, and one user brings many events.
    The chi-square statistic is therefore divided by the dispersion of the
    buckets' counts between slots: with independent events it is about one.
    """
    numbered = F.transform(
        memberships(), lambda m: F.struct(m["bucket"].alias("bucket"), digits_to_int(m["slot_text"]).alias("slot"))
    )
    ordered = F.sort_array(numbered)
    before = F.concat(F.array(F.lit(None)), ordered)
    distinct = F.array_compact(F.zip_with(ordered, before, lambda m, b: F.when(~m.eqNullSafe(b), m)))
    rows = (
        events.select("*", F.explode(distinct).alias("membership"))
        .withColumns(
            {
                "bucket_id": F.col("membership.bucket"),
                "slot": F.col("membership.slot"),
                "test_bucket_split_id": F.col("membership.slot").cast("string"),
            }
        )
        .where(F.col("slot") < SLOTS)
    )
    rows = facts.with_placement_flags(rows, spec.levels)
    per_slot = metrics.tag_requests(rows, requests).groupBy("request_id", "test_bucket_id", "slot").agg(
        F.count("*").alias("n")
    )
    counts = per_slot.groupBy("request_id", "test_bucket_id").agg(
        F.sum("n").alias("events"), F.sum(F.col("n") * F.col("n")).alias("squares")
    )
    asked = requests.select("request_id", F.explode(F.array_distinct(F.concat("test_ids", "control_ids"))).alias("bucket_id"))
    shares = checked_broadcast(registry.select("bucket_id", "traffic_share"), REGISTRY_BROADCAST_MAX_ROWS)
    found = (
        asked.where(F.col("bucket_id").isNotNull())
        .join(counts.withColumnRenamed("test_bucket_id", "bucket_id"), ["request_id", "bucket_id"], "left")
        .join(shares, "bucket_id", "left")
        .fillna(0, ["events", "squares"])
    )
    every = Window.partitionBy("request_id")
    good_share = F.coalesce((F.col("traffic_share") > 0) & (F.col("traffic_share") < float("inf")), F.lit(False))
    total, buckets = F.sum("events").over(every), F.count("*").over(every)
    variance = (F.col("squares") - F.col("events") * F.col("events") / SLOTS) / (SLOTS - 1)
    usable = (buckets > 1) & (total > 0) & F.min(good_share).over(every)
    expected = F.try_divide(total * F.col("traffic_share"), F.sum("traffic_share").over(every))
    found = found.withColumns(
        {
            "expected": F.when(usable, expected),
            "dispersion": F.when(usable, F.greatest(F.lit(1.0), F.try_divide(SLOTS * F.sum(variance).over(every), total))),
            "buckets": buckets,
        }
    )
    gap = F.col("events") - F.col("expected")
    found = found.withColumn("statistic", F.sum(F.try_divide(gap * gap, "expected")).over(every) / F.col("dispersion"))
    return found.withColumn("p_value", chi_square_p_value("statistic", F.col("buckets") - 1)).select(
        "request_id",
        "bucket_id",
        "events",
        "expected",
        "dispersion",
        "statistic",
        "p_value",
        (F.col("p_value") < 0.05).alias("mismatch"),
    )
