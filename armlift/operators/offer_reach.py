"""How many different offers are clicked, over any recent span of days and per region or in all.

Distinct counts cannot be added up over days or regions. Each day, bucket and region
therefore keeps a sketch of its offers, from which the sketch of any span can be put
together without reading the events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlift.operators.monitoring import event_buckets

WINDOW_DAYS = (1, 7, 28)
#: log2 of a sketch's registers; 14 gives a standard error of 0.8% in at most 16 KB.
SKETCH_SIZE = 14
SUMMARIES = "test_bucket_id int, geo_id int, offers binary, day date"


def daily_offers(clicks: DataFrame) -> DataFrame:
    """A sketch of the offers clicked per day, bucket and region; an event counts for each of its buckets."""
    rows = clicks.where(F.col("ware_md5").isNotNull()).select(
        "day", "geo_id", "ware_md5", F.explode(event_buckets()).alias("test_bucket_id")
    )
    sketch = F.hll_sketch_agg("ware_md5", SKETCH_SIZE).alias("offers")
    return rows.groupBy("test_bucket_id", "geo_id", "day").agg(sketch)


def offer_reach(summaries: DataFrame, first_day, last_day, windows: tuple[int, ...] = WINDOW_DAYS) -> DataFrame:
    """Estimated number of different offers per bucket, region and span, and per bucket and span over all regions.

    A span is the given number of days up to ``last_day``. Spans without clicks have no
    row. Each summary is sent to one place only, where it serves all spans.
    """
    rows = summaries.where(F.col("day").between(first_day, last_day))
    region = rows.select("test_bucket_id", F.lit(False).alias("all_regions"), "geo_id", "day", "offers")
    everywhere = rows.groupBy("test_bucket_id", "day").agg(F.hll_union_agg("offers").alias("offers"))
    daily = region.unionByName(
        everywhere.withColumns({"all_regions": F.lit(True), "geo_id": F.lit(None).cast("int")})
    )
    place = ["test_bucket_id", "all_regions", "geo_id"]
    ends = daily.select(*place).distinct().withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    ends = ends.withColumn("offers", F.lit(None).cast("binary"))
    rows = daily.withColumn("end", F.lit(False)).unionByName(ends.withColumn("end", F.lit(True)))
    days = Window.partitionBy(*place).orderBy(F.unix_date("day"))
    spans = {f"_{n}": F.hll_sketch_estimate(F.hll_union_agg("offers").over(days.rangeBetween(1 - n, 0))) for n in windows}
    counts = F.array(*(F.struct(F.lit(n).alias("window_days"), F.col(f"_{n}").cast("double").alias("offers")) for n in windows))
    found = rows.withColumns(spans).where("end").select(*place, F.col("day").alias("last_day"), F.inline(counts))
    return found.where(F.col("offers") > 0)
