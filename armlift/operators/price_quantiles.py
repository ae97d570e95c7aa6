"""Exact price quantiles of test and control buckets, with intervals for their difference.

Prices are counted once per bucket, split and price. Quantiles, the spread of their ranks
between splits and the interval bounds are all read from these counts, which are far
fewer than the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armlift.config import BuildSpec
from armlift.operators import metrics, stats
from armlift.operators.event_counts import event_rows
from armlift.session import cut_lineage

PERCENTS = (50, 90, 99)
ARM = ["request_id", "test_bucket_id"]
#: Two-sided 95% of a normal score.
SCORE = 1.959964


def price_counts(clicks: DataFrame, requests: DataFrame, spec: BuildSpec) -> DataFrame:
    """Events per request, bucket, split and price, each event counted once per bucket."""
    events = clicks.where(F.col("price").isNotNull()).withColumn("click_type", F.lit("cpc"))
    rows = metrics.tag_requests(event_rows(events, spec), requests)
    return rows.groupBy(*ARM, "split_id", "price").agg(F.count("*").alias("n"))


def price_at(place: Column) -> Column:
    """The lowest price that at least ``place`` events cost or undercut; the highest if there are fewer events."""
    reached = F.min(F.when(F.col("up_to") >= place, F.col("price")))
    return F.coalesce(reached, F.max(F.when(place.isNotNull(), F.col("price"))))


def quantile_arms(counts: DataFrame) -> DataFrame:
    """Per bucket and percent: the quantile and those at the ends of its rank's 95% interval (NULL for one split)."""
    counts = cut_lineage(counts)
    prices = counts.groupBy(*ARM, "price").agg(F.sum("n").alias("n"))
    every = Window.partitionBy(*ARM)
    prices = prices.withColumns({"up_to": F.sum("n").over(every.orderBy("price")), "events": F.sum("n").over(every)})
    prices = prices.withColumn("percent", F.explode(F.array(*map(F.lit, PERCENTS))))
    place = F.col("percent") * F.col("events") / 100
    reach = SCORE * F.col("error") * F.col("events")
    found = prices.groupBy(*ARM, "percent").agg(price_at(place).alias("quantile"))
    below = F.coalesce(F.sum(F.when(F.col("price") <= F.col("quantile"), F.col("n"))), F.lit(0))
    splits = counts.join(found, ARM).groupBy(*ARM, "percent", "split_id").agg(
        below.cast("double").alias("x"), F.sum("n").cast("double").alias("y")
    )
    spread = stats.ratio_of_sums(splits, [*ARM, "percent"]).select(*ARM, "percent", F.sqrt("variance").alias("error"))
    ends = prices.join(spread, [*ARM, "percent"]).groupBy(*ARM, "percent").agg(
        price_at(place - reach).alias("low"), price_at(place + reach).alias("high")
    )
    return found.join(ends, [*ARM, "percent"])


def price_quantile_effects(clicks: DataFrame, requests: DataFrame, spec: BuildSpec) -> DataFrame:
    """Median, 90% and 99% click price of every test bucket against every control bucket of each request.

    The interval of a difference combines those of both quantiles. Buckets without
    events have NULL prices.
    """
    arms = cut_lineage(quantile_arms(price_counts(clicks, requests, spec)))
    ids = {name: F.array_distinct(F.array_compact(name)) for name in ("test_ids", "control_ids")}
    found = requests.withColumns(ids).select("request_id", "test_ids", F.explode("control_ids").alias("control_id"))
    found = found.select("request_id", "control_id", F.explode("test_ids").alias("test_id"))
    found = found.withColumn("percent", F.explode(F.array(*map(F.lit, PERCENTS))))
    for side in ("test", "control"):
        names = {"test_bucket_id": f"{side}_id", **{c: f"{side}_{c}" for c in ("quantile", "low", "high")}}
        found = found.join(arms.withColumnsRenamed(names), ["request_id", f"{side}_id", "percent"], "left")
    difference = F.col("test_quantile") - F.col("control_quantile")

    def reach(up: str, down: str) -> Column:
        """Distance to the bound that lies towards a higher ``up`` side and a lower ``down`` side."""
        above = (F.col(f"{up}_high") - F.col(f"{up}_quantile")).cast("double")
        below = (F.col(f"{down}_quantile") - F.col(f"{down}_low")).cast("double")
        return F.sqrt(above * above + below * below)

    return found.select(
        "request_id",
        F.col("control_id").cast("int").alias("control_id"),
        F.col("test_id").cast("int").alias("test_id"),
        "percent",
        F.col("control_quantile").alias("control_price"),
        F.col("test_quantile").alias("test_price"),
        difference.alias("difference"),
        (difference - reach("control", "test")).alias("ci_low"),
        (difference + reach("test", "control")).alias("ci_high"),
    )
