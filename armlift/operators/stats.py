"""Grouped statistics over the long sample table.

Every operator is generic over extra grouping ``keys`` (for example
``("request_id",)``), so one plan handles every request, level, arm pair and
metric at once instead of looping on the driver. Inputs here are small: one
row per level, bucket, split and metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armlift.config import ALPHA, BOX_METRICS, EXACT_RANK_LIMIT, LEVEL_NAMES, METRICS
from armlift.functions.columns import round_half_even
from armlift.functions.distributions import (
    detectable_shift_of,
    normal_p_value,
    rank_sum_exact_p_value,
    t_test_p_value,
)


def comparison_grid(
    requests: DataFrame,
    keys: tuple[str, ...] = ("request_id",),
    levels: tuple[str, ...] = LEVEL_NAMES,
    metrics: tuple[str, ...] = METRICS,
) -> DataFrame:
    """Every level x control x test x metric of each request, with list positions.

    Built with generators on each request row, so it is never a cross join of
    two tables. Controls are never pooled or compared with each other; an id
    listed twice in one list counts once.
    """
    controls = F.array_distinct("control_ids")
    tests = F.array_distinct("test_ids")
    g = requests.select(
        *keys,
        F.size(controls).alias("n_controls"),
        F.size(tests).alias("n_tests"),
        tests.alias("_tests"),
        F.posexplode(controls).alias("control_pos", "control_id"),
    )
    g = g.select("*", F.posexplode("_tests").alias("test_pos", "test_id")).drop("_tests")
    g = g.select("*", F.posexplode(F.array(*[F.lit(x) for x in levels])).alias("level_pos", "pplevel"))
    return g.select("*", F.posexplode(F.array(*[F.lit(x) for x in metrics])).alias("param_pos", "param"))


def _comparison_cols(keys: tuple[str, ...]) -> list[str]:
    return [*keys, "pplevel", "control_id", "test_id", "param"]


def arm_summary(samples_long: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sample size, means and variance of each bucket's per-split values.

    ``mean`` follows R's ``mean``: NULL as soon as one value is NULL. The
    tests use ``mean_non_null`` and ``var_samp``, which skip NULLs. Sums are
    exact decimals, converted to double only for the division.
    """
    v = F.col("value")
    n_all = F.count(F.lit(1))
    total = F.sum(v).cast("double")
    return samples_long.groupBy(*keys, "pplevel", "test_bucket_id", "param").agg(
        n_all.alias("n_samples"),
        F.count(v).alias("n_values"),
        F.when(F.count(v) == n_all, F.try_divide(total, n_all)).alias("mean"),
        F.try_divide(total, F.count(v)).alias("mean_non_null"),
        F.var_samp(v.cast("double")).alias("var_samp"),
    )


def _arm(arms: DataFrame, keys: tuple[str, ...], role: str, suffix: str) -> DataFrame:
    return arms.select(
        *keys,
        "pplevel",
        "param",
        F.col("test_bucket_id").alias(role),
        *[F.col(c).alias(f"{c}_{suffix}") for c in ("n_samples", "n_values", "mean", "mean_non_null", "var_samp")],
    )


def with_arm_stats(grid: DataFrame, arms: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Joins the test (``*_t``) and control (``*_c``) arm statistics to each comparison."""
    on = [*keys, "pplevel", "param"]
    return grid.join(_arm(arms, keys, "test_id", "t"), [*on, "test_id"], "left").join(
        _arm(arms, keys, "control_id", "c"), [*on, "control_id"], "left"
    )


def welch_columns() -> dict[str, Column]:
    """t, df and two-sided p of Welch's test from joined arm statistics (test is sample 1)."""
    n1 = F.coalesce(F.col("n_values_t"), F.lit(0))
    n2 = F.coalesce(F.col("n_values_c"), F.lit(0))
    a = F.try_divide(F.col("var_samp_t"), n1)
    b = F.try_divide(F.col("var_samp_c"), n2)
    ok = (n1 >= 2) & (n2 >= 2) & ((a + b) > 0)
    t = F.when(ok, F.try_divide(F.col("mean_non_null_t") - F.col("mean_non_null_c"), F.sqrt(a + b)))
    df = F.when(
        ok,
        F.try_divide((a + b) * (a + b), F.try_divide(a * a, n1 - 1) + F.try_divide(b * b, n2 - 1)),
    )
    return {"n_test": n1.cast("long"), "n_control": n2.cast("long"), "t": t, "df": df}


def welch_t_test(arms: DataFrame, grid: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Welch's unequal-variance t-test per comparison, over non-NULL values."""
    joined = with_arm_stats(grid.select(*_comparison_cols(keys)), arms, keys)
    cols = welch_columns()
    out = joined.select(*_comparison_cols(keys), *[c.alias(name) for name, c in cols.items()])
    return out.withColumn("p_value", t_test_p_value("t", "df"))


def detectable_effects(samples_long: DataFrame, grid: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The smallest true difference that each comparison's t-test would have found four times in five.

    ``smallest_effect`` is in units of the metric, ``smallest_lift`` relative to the
    control mean. Undefined wherever the t-test is.
    """
    joined = with_arm_stats(grid, arm_summary(samples_long, keys), keys)
    cols = welch_columns()
    error = F.sqrt(
        F.try_divide(F.col("var_samp_t"), F.col("n_values_t")) + F.try_divide(F.col("var_samp_c"), F.col("n_values_c"))
    )
    out = joined.withColumns({"df": cols["df"], "std_error": F.when(cols["df"].isNotNull(), error)})
    out = out.withColumn("smallest_effect", detectable_shift_of("df") * F.col("std_error"))
    lift = F.when(F.col("mean_non_null_c") > 0, F.col("smallest_effect") / F.col("mean_non_null_c"))
    return out.select(*_comparison_cols(keys), "std_error", "df", "smallest_effect", lift.alias("smallest_lift"))


def pooled_midranks(samples_long: DataFrame, grid: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Midranks of every non-NULL value within the pooled samples of each comparison.

    Values are ordered as exact decimals; tied values share the mean of the
    ranks they span: rank() + (ties - 1) / 2. Each window holds at most the
    two arms' splits.
    """
    pairs = grid.select(*_comparison_cols(keys))
    values = samples_long.where(F.col("value").isNotNull()).select(
        *keys, "pplevel", "param", "test_bucket_id", "split_id", "value"
    )
    on = [*keys, "pplevel", "param"]
    test_rows = pairs.join(values.withColumnRenamed("test_bucket_id", "test_id"), [*on, "test_id"]).withColumn(
        "arm", F.lit("test")
    )
    control_rows = pairs.join(
        values.withColumnRenamed("test_bucket_id", "control_id"), [*on, "control_id"]
    ).withColumn("arm", F.lit("control"))
    pooled = test_rows.unionByName(control_rows)
    part = _comparison_cols(keys)
    peers = F.count(F.lit(1)).over(Window.partitionBy(*part, "value"))
    rank = F.rank().over(Window.partitionBy(*part).orderBy("value"))
    return pooled.select(
        *part,
        "arm",
        "split_id",
        F.col("value").cast("double").alias("value"),
        (rank + (peers - 1) / 2.0).cast("double").alias("midrank"),
        peers.alias("ties"),
    )


def mann_whitney_test(
    midranks: DataFrame, grid: DataFrame, keys: tuple[str, ...] = (), exact_limit: int = EXACT_RANK_LIMIT
) -> DataFrame:
    """Two-sided Mann-Whitney test per comparison from the pooled midranks.

    Exact when both samples are below ``exact_limit`` and nothing ties;
    otherwise the normal approximation with tie and continuity corrections.
    """
    part = _comparison_cols(keys)
    is_test = F.col("arm") == "test"
    sums = midranks.groupBy(*part).agg(
        F.count_if(is_test).alias("n1"),
        F.count_if(~is_test).alias("n2"),
        F.sum(F.when(is_test, F.col("midrank"))).alias("r1"),
        F.sum(F.col("ties") * F.col("ties") - 1).cast("double").alias("tie_term"),
    )
    joined = grid.select(*part).join(sums, part, "left")
    n1 = F.coalesce(F.col("n1"), F.lit(0)).cast("long")
    n2 = F.coalesce(F.col("n2"), F.lit(0)).cast("long")
    has_both = (n1 > 0) & (n2 > 0)
    u = F.when(has_both, F.coalesce(F.col("r1"), F.lit(0.0)) - n1 * (n1 + 1) / 2.0)
    exact = F.when(has_both, (n1 < exact_limit) & (n2 < exact_limit) & (F.col("tie_term") == 0))
    big_n = (n1 + n2).cast("double")
    sigma2 = (n1 * n2).cast("double") / 12.0 * (big_n + 1 - F.try_divide(F.col("tie_term"), big_n * (big_n - 1)))
    d = u - (n1 * n2) / 2.0
    z = F.when(has_both & (sigma2 > 0), F.try_divide(d - F.signum(d) * 0.5, F.sqrt(sigma2)))
    out = joined.select(
        *part,
        n1.alias("n_test"),
        n2.alias("n_control"),
        u.alias("u"),
        exact.alias("exact"),
        z.alias("_z"),
    )
    out = out.withColumn("_p_exact", rank_sum_exact_p_value(F.when(F.col("exact"), F.col("u")), "n_test", "n_control")).withColumn(
        "_p_normal", normal_p_value("_z")
    )
    p = F.when(F.col("exact"), F.col("_p_exact")).when(F.col("exact") == F.lit(False), F.col("_p_normal"))
    return out.withColumn("p_value", p).drop("_z", "_p_exact", "_p_normal")


def absolute_delta(test_mean: Column, control_mean: Column) -> Column:
    """Test mean minus control mean, from the unrounded means."""
    return test_mean - control_mean


def relative_lift(test_mean: Column, control_mean: Column) -> Column:
    """Test mean over control mean minus one; NULL when the control mean is 0 or NULL."""
    return F.when(control_mean != 0, F.try_divide(test_mean, control_mean) - 1)


def significance_flag(p: Column, alpha: float = ALPHA) -> Column:
    """p rounded to 3 decimals below alpha; NULL stays NULL (never NaN-compared)."""
    return F.when(p.isNotNull(), round_half_even(p, 3) < F.lit(alpha))


def experiment_report(
    samples_long: DataFrame, grid: DataFrame, keys: tuple[str, ...] = (), alpha: float = ALPHA
) -> DataFrame:
    """Means, difference, lift and both tests for every comparison of the grid.

    A bucket with no rows still gets its rows, with NULL for every value that
    needs its sample. Position columns of the grid are kept for ordering.
    """
    arms = arm_summary(samples_long, keys)
    welch = welch_t_test(arms, grid, keys).select(*_comparison_cols(keys), F.col("p_value").alias("p_tt"))
    ranks = pooled_midranks(samples_long, grid, keys)
    mw = mann_whitney_test(ranks, grid, keys).select(*_comparison_cols(keys), F.col("p_value").alias("p_mw"))
    joined = with_arm_stats(grid, arms, keys)
    joined = joined.join(welch, _comparison_cols(keys), "left").join(mw, _comparison_cols(keys), "left")
    test_mean = F.col("mean_t")
    control_mean = F.col("mean_c")
    rate = relative_lift(test_mean, control_mean)
    return joined.select(
        *keys,
        "level_pos",
        "control_pos",
        "test_pos",
        "param_pos",
        "n_controls",
        "n_tests",
        "pplevel",
        F.col("control_id").cast("int").alias("control_id"),
        F.col("test_id").cast("int").alias("test_id"),
        "param",
        round_half_even(control_mean, 2).alias("control_mean"),
        round_half_even(test_mean, 2).alias("test_mean"),
        round_half_even(absolute_delta(test_mean, control_mean), 2).alias("delta"),
        round_half_even(rate, 3).alias("rate"),
        round_half_even(F.col("p_tt"), 3).alias("p_value_tt"),
        round_half_even(F.col("p_mw"), 3).alias("p_value_mw"),
        significance_flag(F.col("p_tt"), alpha).alias("stat_significant_tt"),
        significance_flag(F.col("p_mw"), alpha).alias("stat_significant_mw"),
    )


def box_summary(samples_long: DataFrame, keys: tuple[str, ...] = (), metrics: tuple[str, ...] = BOX_METRICS):
    """Box-plot numbers per level, bucket and metric over the non-NULL split values.

    Quartiles interpolate linearly between order statistics; whiskers end at
    the furthest values within 1.5 IQR of the box; outliers are listed in
    ascending order. Each group holds at most the splits of one bucket.
    """
    part = [*keys, "pplevel", "test_bucket_id", "param"]
    rows = samples_long.where(F.col("param").isin(list(metrics))).withColumn("v", F.col("value").cast("double"))
    quart = F.percentile(F.col("v"), [0.25, 0.5, 0.75]).over(Window.partitionBy(*part))
    rows = rows.withColumn("_q", quart)
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    lo = q1 - (q3 - q1) * 1.5
    hi = q3 + (q3 - q1) * 1.5
    v = F.col("v")
    n = F.count(v)
    outside = F.when((v < lo) | (v > hi), v)
    return rows.groupBy(*part).agg(
        n.alias("n"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.first(q1, ignorenulls=True).alias("q1"),
        F.first(med, ignorenulls=True).alias("median"),
        F.first(q3, ignorenulls=True).alias("q3"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.when(n > 0, F.sort_array(F.collect_list(outside))).alias("outliers"),
    )


def ratio_of_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of ``x`` over sum of ``y`` per group, with its variance by the delta method.

    Each row is one split. The variance is NULL for a single split.
    """
    every = Window.partitionBy(*keys)
    rows = rows.withColumn("ratio", F.sum("x").over(every) / F.sum("y").over(every))
    gap = F.col("x") - F.col("ratio") * F.col("y")
    n, total = F.count("*"), F.sum("y")
    return rows.groupBy(*keys, "ratio").agg(
        F.when(n >= 2, F.try_divide(n, n - 1) * F.sum(gap * gap) / (total * total)).alias("variance"), total.alias("total")
    )
