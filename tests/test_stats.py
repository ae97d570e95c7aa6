"""The significance tests against brute-force versions on small samples built here."""

from __future__ import annotations

import itertools
import math
import statistics

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from armlift.functions.distributions import mann_whitney_exact, normal_p_value, t_test_p_value
from armlift.operators import stats


def _brute_exact_p(x, y):
    """Two-sided exact p from every assignment of the pooled ranks to the first sample."""
    pooled = sorted(x + y)
    ranks = {v: i + 1 for i, v in enumerate(pooled)}
    n1, n2 = len(x), len(y)
    u_obs = sum(ranks[v] for v in x) - n1 * (n1 + 1) / 2
    k = min(u_obs, n1 * n2 - u_obs)
    us = [sum(c) - n1 * (n1 + 1) / 2 for c in itertools.combinations(range(1, n1 + n2 + 1), n1)]
    return u_obs, min(1.0, 2 * sum(1 for u in us if u <= k) / len(us))


def _t_density(x, df):
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    return c * (1 + x * x / df) ** (-(df + 1) / 2)


def _brute_t_p(t, df, steps=200_000):
    """Two-sided tail of Student's t by Simpson's rule on [0, |t|]."""
    a, b = 0.0, abs(t)
    h = (b - a) / steps
    s = _t_density(a, df) + _t_density(b, df)
    for i in range(1, steps):
        s += (4 if i % 2 else 2) * _t_density(a + i * h, df)
    return 1 - 2 * s * h / 3


@pytest.mark.parametrize("x,y", [([1.5, 3.0, 7.0, 9.0], [2.0, 4.0, 5.0, 6.0, 8.0]), ([10, 11, 12], [1, 2, 3, 4])])
def test_exact_rank_sum_matches_enumeration(x, y):
    u, p = _brute_exact_p(list(x), list(y))
    assert mann_whitney_exact(u, len(x), len(y)) == pytest.approx(p, rel=1e-12)


def test_student_t_tail_matches_integration(spark):
    cases = [(0.3, 4.0), (2.1, 7.5), (-3.3, 18.2), (1.0, 1.0)]
    for row in spark.createDataFrame(cases, "t double, df double").withColumn("p", t_test_p_value("t", "df")).collect():
        assert row.p == pytest.approx(_brute_t_p(row.t, row.df), abs=1e-7)


def test_tails_at_their_edges(spark):
    nan, inf = float("nan"), float("inf")
    cases = [(0.0, 5.0), (None, 5.0), (nan, 5.0), (inf, 5.0), (2.0, None), (2.0, 0.0), (40.0, 300.0)]
    rows = spark.createDataFrame(cases, "t double, df double").withColumn("p", t_test_p_value("t", "df")).collect()
    assert [r.p for r in rows[:-1]] == [1.0, None, None, None, None, None]
    assert 0 <= rows[-1].p < 1e-100
    rows = spark.createDataFrame([(1.959963984540054,), (0.0,), (None,), (nan,)], "z double")
    found = [r.p for r in rows.select(normal_p_value("z").alias("p")).collect()]
    assert found == [pytest.approx(0.05, abs=1e-12), 1.0, None, None]


def test_exact_limit_of_the_caller_decides(spark):
    samples = _samples(spark, {1: [float(2 * i) for i in range(60)], 2: [float(2 * i + 1) for i in range(60)]})
    grid, keys = _grid(spark), ("request_id",)
    ranks = stats.pooled_midranks(samples, grid, keys)
    exact = stats.mann_whitney_test(ranks, grid, keys, exact_limit=100).collect()[0]
    normal = stats.mann_whitney_test(ranks, grid, keys).collect()[0]
    assert exact["exact"] and not normal["exact"]
    assert exact["p_value"] == pytest.approx(normal["p_value"], abs=0.01)


def _samples(spark, arms):
    rows = [
        Row(request_id=0, pplevel="pp_do", test_bucket_id=bucket, param="m", split_id=i, value=v)
        for bucket, values in arms.items()
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows).withColumn("value", F.col("value").cast("decimal(20,2)"))


def _grid(spark):
    requests = spark.createDataFrame([Row(request_id=0, test_ids=[1], control_ids=[2])])
    return stats.comparison_grid(requests, ("request_id",), levels=("pp_do",), metrics=("m",))


def test_spark_tests_match_brute_force(spark):
    # Small test arms; the test arm holds a NULL split, which both tests skip.
    test_values = [3.5, 7.25, 1.0, 9.0, 4.0, None]
    control_values = [2.0, 5.5, 6.0, 0.5, 8.0]
    samples = _samples(spark, {1: test_values, 2: control_values})
    grid = _grid(spark)
    keys = ("request_id",)
    ranks = stats.pooled_midranks(samples, grid, keys)
    mw = stats.mann_whitney_test(ranks, grid, keys).collect()[0]
    x = [v for v in test_values if v is not None]
    y = control_values
    u, p = _brute_exact_p(x, y)
    assert mw["u"] == u and mw["exact"] is True
    assert mw["p_value"] == pytest.approx(p, rel=1e-12)

    welch = stats.welch_t_test(stats.arm_summary(samples, keys), grid, keys).collect()[0]
    va, vb = statistics.variance(x) / len(x), statistics.variance(y) / len(y)
    t = (statistics.mean(x) - statistics.mean(y)) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va**2 / (len(x) - 1) + vb**2 / (len(y) - 1))
    assert welch["t"] == pytest.approx(t, rel=1e-12)
    assert welch["df"] == pytest.approx(df, rel=1e-12)
    assert welch["p_value"] == pytest.approx(_brute_t_p(t, df), abs=1e-7)


def test_separated_samples_give_smallest_exact_p(spark):
    samples = _samples(spark, {1: [6.0, 7.0, 8.0, 9.0, 10.0], 2: [1.0, 2.0, 3.0, 4.0, 5.0]})
    grid = _grid(spark)
    keys = ("request_id",)
    mw = stats.mann_whitney_test(stats.pooled_midranks(samples, grid, keys), grid, keys).collect()[0]
    assert mw["u"] == 25 and mw["exact"] is True
    assert mw["p_value"] == pytest.approx(0.00793651, abs=5e-9)


def test_ties_use_normal_approximation(spark):
    # Tied values across the arms force the normal approximation with tie correction.
    test_values = [1.0, 2.0, 2.0, 3.0, 5.0]
    control_values = [2.0, 3.0, 4.0, 4.0]
    samples = _samples(spark, {1: test_values, 2: control_values})
    grid = _grid(spark)
    keys = ("request_id",)
    mw = stats.mann_whitney_test(stats.pooled_midranks(samples, grid, keys), grid, keys).collect()[0]
    pooled = sorted(test_values + control_values)
    midrank = {v: statistics.mean(i + 1 for i, w in enumerate(pooled) if w == v) for v in set(pooled)}
    n1, n2 = len(test_values), len(control_values)
    u = sum(midrank[v] for v in test_values) - n1 * (n1 + 1) / 2
    n = n1 + n2
    ties = sum(pooled.count(v) ** 3 - pooled.count(v) for v in set(pooled))
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1))))
    d = u - n1 * n2 / 2
    z = (d - math.copysign(0.5, d)) / sigma
    assert mw["exact"] is False
    assert mw["u"] == pytest.approx(u)
    assert mw["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-12)


def test_empty_arm_gives_null_tests(spark):
    samples = _samples(spark, {1: [1.0, 2.0, 3.0]})
    grid = _grid(spark)
    keys = ("request_id",)
    mw = stats.mann_whitney_test(stats.pooled_midranks(samples, grid, keys), grid, keys).collect()[0]
    welch = stats.welch_t_test(stats.arm_summary(samples, keys), grid, keys).collect()[0]
    assert mw["p_value"] is None and mw["n_control"] == 0
    assert welch["p_value"] is None
