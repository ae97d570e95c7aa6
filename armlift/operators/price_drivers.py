"""Why click prices differ between two buckets: other categories, or other prices within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlift.config import BuildSpec
from armlift.operators import metrics
from armlift.operators.event_counts import event_rows

PAIR = ["request_id", "control_id", "test_id"]


def price_drivers(clicks: DataFrame, requests: DataFrame, spec: BuildSpec) -> DataFrame:
    """Splits each difference in mean click price between test and control over the categories.

    ``mix_effect`` is what a category adds because its share of the clicks differs,
    ``price_effect`` what it adds because its own mean price does. Over all categories both
    add up to the difference of the means. A category that one bucket lacks has the other's
    price there. Clicks without a category form one of their own.
    """
    events = clicks.where(F.col("price").isNotNull()).withColumn("click_type", F.lit("cpc"))
    rows = metrics.tag_requests(event_rows(events, spec), requests)
    sums = rows.groupBy("request_id", "test_bucket_id", "hid").agg(
        F.count("*").alias("clicks"), F.sum("click_price_rub").cast("double").alias("price")
    )
    distinct = lambda name: F.explode(F.array_distinct(F.array_compact(name)))
    pairs = requests.select("request_id", "test_ids", distinct("control_ids").alias("control_id"))
    pairs = pairs.select("request_id", "control_id", distinct("test_ids").alias("test_id"))
    sides = F.array(
        *(F.struct(F.lit(side).alias("side"), F.col(f"{side}_id").alias("test_bucket_id")) for side in ("control", "test"))
    )
    found = pairs.select(*PAIR, F.inline(sides)).join(sums, ["request_id", "test_bucket_id"])
    of = lambda side, name: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(name))), F.lit(0))
    found = found.groupBy(*PAIR, "hid").agg(
        *(of(side, name).alias(f"{side}_{name}") for side in ("control", "test") for name in ("clicks", "price"))
    )
    every = Window.partitionBy(*PAIR)
    totals = {f"{c}_total": F.sum(c).over(every) for c in ("control_clicks", "test_clicks", "control_price", "test_price")}
    found = found.withColumns(totals).where("control_clicks_total > 0 AND test_clicks_total > 0")
    share = {side: F.col(f"{side}_clicks") / F.col(f"{side}_clicks_total") for side in ("control", "test")}
    own = {side: F.try_divide(f"{side}_price", f"{side}_clicks") for side in ("control", "test")}
    price = {side: F.coalesce(own[side], own[other]) for side, other in (("control", "test"), ("test", "control"))}
    middle = sum(F.col(f"{side}_price_total") / F.col(f"{side}_clicks_total") for side in ("control", "test")) / 2
    return found.select(
        "request_id",
        F.col("control_id").cast("int").alias("control_id"),
        F.col("test_id").cast("int").alias("test_id"),
        "hid",
        F.col("control_clicks").cast("long").alias("control_clicks"),
        F.col("test_clicks").cast("long").alias("test_clicks"),
        ((share["test"] - share["control"]) * ((price["test"] + price["control"]) / 2 - middle)).alias("mix_effect"),
        ((price["test"] - price["control"]) * (share["test"] + share["control"]) / 2).alias("price_effect"),
    )
