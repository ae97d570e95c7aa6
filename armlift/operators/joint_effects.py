"""Effects of all experiments on click price, estimated together.

A click belongs to arms of many experiments at once, so comparing two buckets alone also
compares whatever else their clicks were part of. Here the price is fitted on a constant
and an indicator of every registered bucket. Clicks in the same set of buckets have the
same indicators, so they are summed first; the fit needs only products of buckets, whose
number is set by the registry.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armlift.config import BuildSpec
from armlift.operators import attribution
from armlift.operators.interactions import arm_pairs
from armlift.operators.monitoring import event_buckets
from armlift.session import cut_lineage

#: Most buckets of a registry that are fitted together.
MAX_BUCKETS = 5000
#: Number of the constant among the regressors, where no bucket id can be.
CONSTANT = -1
#: Sums this much smaller than their terms are rounding.
ROUNDING = 1e-11

RESULT = (
    "experiment_id int, control_id int, test_id int, control_events long, test_events long, "
    "raw_difference double, effect double, std_error double, p_value double"
)


def price_sums(clicks: DataFrame, buckets: list[int], spec: BuildSpec) -> DataFrame:
    """Events, sum and sum of squares of the price for each set of registered buckets that clicks are in."""
    price = attribution.click_price_conversion("price", spec).cast("double")
    known = F.filter(event_buckets(), lambda bucket: bucket.isin(buckets))
    rows = clicks.where(F.col("price").isNotNull()).select(
        F.array_append(F.sort_array(known), F.lit(CONSTANT)).alias("regressors"), price.alias("y")
    )
    y = F.col("y")
    return rows.groupBy("regressors").agg(F.count("*").alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"))


def product_matrix(sums: DataFrame, weight: Column, place: dict[int, int]) -> np.ndarray:
    """Sum of ``weight`` over the clicks that have both regressors, for all pairs of regressors."""
    pairs = sums.select(weight.alias("weight"), "regressors", F.explode("regressors").alias("a"))
    pairs = pairs.select("weight", "a", F.explode("regressors").alias("b"))
    found = np.zeros((len(place), len(place)))
    for a, b, total in pairs.groupBy("a", "b").agg(F.sum("weight")).collect():
        found[place[a], place[b]] = total
    return found


def joint_effects(clicks: DataFrame, registry: DataFrame, spec: BuildSpec) -> DataFrame:
    """Difference in click price of every control and test bucket, corrected for all other experiments.

    ``raw_difference`` compares the plain means. ``effect`` comes from the joint least
    squares fit, its standard error allows for prices that vary differently between
    clicks. Both are NULL if the clicks cannot tell the effect from others.
    """
    buckets = [row[0] for row in registry.select("bucket_id").distinct().limit(MAX_BUCKETS + 1).collect()]
    if len(buckets) > MAX_BUCKETS:
        raise ValueError(f"at most {MAX_BUCKETS} buckets are fitted together")
    place = {bucket: i for i, bucket in enumerate([CONSTANT, *sorted(buckets)])}
    sums = cut_lineage(price_sums(clicks, buckets, spec))
    counts = product_matrix(sums, F.col("n").cast("double"), place)
    totals = np.diag(product_matrix(sums, F.col("y"), place))
    # regressors of equal size, so that small buckets are not taken for rounding
    scale = 1 / np.sqrt(np.maximum(np.diag(counts), 1))
    values, vectors = np.linalg.eigh(counts * np.outer(scale, scale))
    used = values > ROUNDING * max(values.max(), 1)
    vectors = vectors[:, used]
    inverse = np.outer(scale, scale) * ((vectors / values[used]) @ vectors.T)
    fit = inverse @ totals
    weights = F.create_map(*(F.lit(x) for bucket, i in place.items() for x in (bucket, float(fit[i]))))
    guess = F.aggregate("regressors", F.lit(0.0), lambda total, bucket: total + weights[bucket])
    residual = F.col("yy") - 2 * guess * F.col("y") + F.col("n") * guess * guess
    spread = product_matrix(sums, F.when(residual > ROUNDING * F.col("yy"), residual).otherwise(0.0), place)
    covariance = inverse @ spread @ inverse
    rows = []
    for row in arm_pairs(registry).collect():
        control, test = place[row["control"]], place[row["test"]]
        n = counts[control, control], counts[test, test]
        raw = totals[test] / n[1] - totals[control] / n[0] if all(n) else None
        contrast = np.zeros(len(place))
        contrast[[control, test]] = -1, 1
        scaled = contrast * scale
        effect = error = p = None
        if all(n) and np.abs(scaled - vectors @ (vectors.T @ scaled)).max() < 1e-7 * np.abs(scaled).max():
            effect, error = float(contrast @ fit), math.sqrt(max(float(contrast @ covariance @ contrast), 0.0))
            p = math.erfc(abs(effect) / error / math.sqrt(2)) if error else None
        ids = row["experiment_id"], row["control"], row["test"]
        rows.append((*ids, int(n[0]), int(n[1]), None if raw is None else float(raw), effect, error, p))
    return registry.sparkSession.createDataFrame(rows, RESULT)
