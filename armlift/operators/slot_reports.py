"""Intervals for the lifts of the reports, from the totals of traffic slots.

Users are dealt to a hundred slots, so the slots of a bucket are a hundred equal samples
of its traffic. Both reports here work on their totals alone, whose number depends on the
requests and not on the size of the facts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armlift.config import LEVEL_NAMES, METRICS
from armlift.operators import metrics, stats
from armlift.operators.event_counts import SLOTS
from armlift.session import cut_lineage

REPLICATES = 1000
#: Width of the effects, as logarithms, that the sequential test looks for first.
EFFECT_WIDTH = 0.05
ALPHA = 0.05


def distinct_buckets(requests: DataFrame) -> DataFrame:
    """The requests with each bucket listed once, without NULLs, and with one split for each slot."""
    ids = {name: F.array_distinct(F.array_compact(name)) for name in ("test_ids", "control_ids")}
    return requests.withColumns({**ids, "num_splits": F.lit(SLOTS)})


def slot_totals(cube: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Each metric's total per level, bucket and slot, as doubles; NULL sums count as 0, NULL slots are left out."""
    levels = F.array_compact(F.array(*(F.when(F.col(name), F.lit(name)) for name in LEVEL_NAMES)))
    rows = cube.where(F.col("split_id").isNotNull()).withColumn("pplevel", F.explode(levels))
    return rows.groupBy(*keys, "pplevel", "test_bucket_id", "split_id").agg(
        *(F.coalesce(F.sum(m), F.lit(0)).cast("double").alias(m) for m in METRICS)
    )


def _compared(arms: DataFrame, requests: DataFrame, keys: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """Every level, pair and metric of the requests, with ``columns`` of both buckets as test_* and control_*."""
    found = stats.comparison_grid(requests, keys)
    for side in ("test", "control"):
        names = {"test_bucket_id": f"{side}_id", **{c: f"{side}_{c}" for c in columns}}
        found = found.join(arms.withColumnsRenamed(names), [*keys, "pplevel", "param", f"{side}_id"], "left")
    return found


def draws(bucket: int, replicates: int) -> np.ndarray:
    """How often each replicate of a bucket draws each slot: SLOTS draws, fixed by a digest of their numbers."""
    found = np.zeros((replicates, SLOTS))
    for r in range(replicates):
        for i in range(1, SLOTS + 1):
            found[r, int(hashlib.md5(f"{bucket}:{r + 1}:{i}".encode()).hexdigest()[:8], 16) % SLOTS] += 1
    return found


def _resampled(replicates: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        weights = draws(int(pdf["test_bucket_id"].iloc[0]), replicates)
        found = []
        for (request, level, bucket), rows in pdf.groupby(["request_id", "pplevel", "test_bucket_id"]):
            values = rows[list(METRICS)].to_numpy(float)
            sums = weights[:, rows["split_id"].to_numpy(int)] @ values
            found += [(request, level, bucket, m, float(values[:, i].sum()), sums[:, i]) for i, m in enumerate(METRICS)]
        return pd.DataFrame(found, columns=["request_id", "pplevel", "test_bucket_id", "param", "total", "sums"])

    return run


def lift_intervals(facts: DataFrame, requests: DataFrame, replicates: int = REPLICATES) -> DataFrame:
    """The lift of every comparison of every request, with a 95% interval from resampled slots.

    Each replicate draws a hundred slots of both buckets with repetition. The draws
    depend only on bucket and replicate, so a report can be repeated exactly, and all
    metrics and levels of a bucket are resampled together. A lift needs a positive
    control total and rows in both buckets.
    """
    requests = distinct_buckets(requests)
    totals = slot_totals(metrics.request_cubes(facts, requests), ("request_id",))
    kind = dict(requests.dtypes)["request_id"]
    sums = totals.groupBy("test_bucket_id").applyInPandas(
        _resampled(replicates),
        f"request_id {kind}, pplevel string, test_bucket_id int, param string, total double, sums array<double>",
    )
    found = _compared(cut_lineage(sums), requests, ("request_id",), ("total", "sums"))

    def lift(test: Column, control: Column) -> Column:
        return F.when(control > 0, test / control - 1)

    lifts = F.array_compact(F.zip_with("test_sums", "control_sums", lift))
    found = found.withColumn("lifts", F.sort_array(F.coalesce(lifts, F.array().cast("array<double>"))))

    def quantile(share: float) -> Column:
        place = (F.size("lifts") - 1) * F.lit(share)
        low = F.floor(place).cast("int")
        below, above = F.get("lifts", low), F.coalesce(F.get("lifts", low + 1), F.get("lifts", low))
        return below + (above - below) * (place - low)

    return found.select(
        "request_id",
        "pplevel",
        F.col("control_id").cast("int").alias("control_id"),
        F.col("test_id").cast("int").alias("test_id"),
        "param",
        lift(F.col("test_total"), F.col("control_total")).alias("lift"),
        quantile(0.025).alias("ci_low"),
        quantile(0.975).alias("ci_high"),
        F.size("lifts").cast("long").alias("replicates"),
    )


def slot_moments(totals: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``mean`` and relative variance of the mean (``spread``) of each bucket's slot totals; missing slots are 0."""
    arm = [*keys, "pplevel", "test_bucket_id", "param"]
    values = totals.unpivot([*keys, "pplevel", "test_bucket_id", "split_id"], list(METRICS), "param", "value")
    values = values.withColumn("mean", F.sum("value").over(Window.partitionBy(*arm)) / SLOTS)
    gap, n = F.col("value") - F.col("mean"), F.count("*")
    squares = F.sum(gap * gap) + (SLOTS - n) * F.col("mean") * F.col("mean")
    even = (n == SLOTS) & (F.min("value") == F.max("value"))  # rounding must not make them differ
    variance = F.when(even, 0.0).otherwise(squares / (SLOTS - 1))
    spread = F.when(F.col("mean") > 0, variance / (SLOTS * F.col("mean") * F.col("mean")))
    return values.groupBy(*arm, "mean").agg(spread.alias("spread"))


def sequential_report(
    facts: DataFrame, requests: DataFrame, first_day, last_day, width: float = EFFECT_WIDTH, alpha: float = ALPHA
) -> DataFrame:
    """Every request's report as of each of its days, safe to read and act on every day.

    The test mixes likelihood ratios over effects of about ``width``. Under equal
    buckets the mixture exceeds 1 / alpha on any day of the run with a chance of at most
    alpha, so the smallest p-value so far may be used as soon as it is small enough, and
    the intervals hold on all days at once. ``first_day`` and ``last_day`` bound the days
    that the facts cover. All days come from one daily cube.
    """
    days = {"start_day": F.greatest("start_day", F.lit(first_day)), "end_day": F.least("end_day", F.lit(last_day))}
    requests = distinct_buckets(requests).withColumns(days)
    keys = ("request_id", "end_day")
    cubes = metrics.window_cubes(metrics.daily_request_cubes(facts, requests))
    arms = cut_lineage(slot_moments(slot_totals(cubes, keys), keys))
    found = _compared(arms, metrics.request_windows(requests), keys, ("mean", "spread"))
    effect = F.when((F.col("test_mean") > 0) & (F.col("control_mean") > 0), F.log(F.col("test_mean") / F.col("control_mean")))
    v, prior = F.col("v"), F.lit(width**2)
    found = found.withColumn("v", F.col("test_spread") + F.col("control_spread"))
    found = found.withColumn("effect", F.when(v > 0, effect))
    ratio = F.sqrt(v / (v + prior)) * F.exp(prior * F.col("effect") ** 2 / (2 * v * (v + prior)))
    reach = F.sqrt(v * (v + prior) / prior * F.log((v + prior) / (alpha**2 * v)))
    pair = ["request_id", "pplevel", "control_id", "test_id", "param"]
    so_far = Window.partitionBy(*pair).orderBy("end_day")
    found = found.withColumns({"reach": F.when(F.col("effect").isNotNull(), reach), "p_now": F.least(F.lit(1.0), 1 / ratio)})
    found = found.withColumn("p_value", F.min(F.when(F.col("effect").isNotNull(), F.col("p_now"))).over(so_far))
    return found.select(
        "request_id",
        F.col("end_day").alias("day"),
        "pplevel",
        F.col("control_id").cast("int").alias("control_id"),
        F.col("test_id").cast("int").alias("test_id"),
        "param",
        (F.exp("effect") - 1).alias("lift"),
        (F.exp(F.col("effect") - F.col("reach")) - 1).alias("ci_low"),
        (F.exp(F.col("effect") + F.col("reach")) - 1).alias("ci_high"),
        "p_value",
        (F.col("p_value") < alpha).alias("significant"),
    )
