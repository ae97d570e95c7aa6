"""Tail probabilities of the significance tests.

The continuous distributions are column expressions over the special functions
of the mathematics library that Spark ships with. Only the exact rank-sum count
runs in Python, on one row per comparison.
"""

from __future__ import annotations

import math
import sys
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from armlift.functions.columns import col

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPECIAL = "org.apache.commons.math3.special"


def _special(name: str, function: str, *args: Column) -> Column:
    doubles = [a.cast("double") for a in args]
    return F.try_reflect(F.lit(f"{_SPECIAL}.{name}"), F.lit(function), *doubles).cast("double")


def _finite(c: Column) -> Column:
    """True for a number; NULL, NaN and infinities give false."""
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def t_test_p_value(t: str | Column, df: str | Column) -> Column:
    """P(|T| >= |t|) for Student's t; NULL where t or df is undefined."""
    t, df = col(t), col(df)
    tail = _special("Beta", "regularizedBeta", df / (df + t * t), df / 2, F.lit(0.5))
    return F.when(_finite(t) & _finite(df) & (df > 0), F.when(t == 0, 1.0).otherwise(F.least(tail, F.lit(1.0))))


def normal_p_value(z: str | Column) -> Column:
    """P(|Z| >= |z|) for a standard normal score; NULL where z is undefined."""
    z = col(z)
    return F.when(_finite(z), _special("Erf", "erfc", F.abs(z) / math.sqrt(2)))


def chi_square_p_value(x: str | Column, df: str | Column) -> Column:
    """Upper tail of a chi-square statistic; NULL where it or df is undefined."""
    x, df = col(x), col(df)
    tail = _special("Gamma", "regularizedGammaQ", df / 2, x / 2)
    return F.when(_finite(x) & (x >= 0) & (df >= 1), F.when(x == 0, 1.0).otherwise(tail))


@lru_cache(maxsize=64)
def rank_sum_counts(n1: int, n2: int) -> tuple[int, ...]:
    """Number of arrangements of two samples giving U = 0 .. n1*n2.

    These are the coefficients of the Gaussian binomial coefficient
    [n1 + n2 choose n1] in q, built as the product over i = 1..n1 of
    (1 - q^(n2+i)) / (1 - q^i) with exact integers.
    """
    top = n1 * n2
    counts = [1] + [0] * top
    for i in range(1, n1 + 1):
        shift = n2 + i
        for k in range(top, shift - 1, -1):
            counts[k] -= counts[k - shift]
        for k in range(i, top + 1):
            counts[k] += counts[k - i]
    return tuple(counts)


def mann_whitney_exact(u: float, n1: int, n2: int) -> float:
    """Exact two-sided p-value min(1, 2 P(U <= min(u, n1 n2 - u))) without ties."""
    low = math.floor(min(u, n1 * n2 - u) + 1e-9)
    return min(1.0, 2 * sum(rank_sum_counts(n1, n2)[: low + 1]) / math.comb(n1 + n2, n1))


@F.pandas_udf(DoubleType())
def rank_sum_exact_p_value(u: pd.Series, n1: pd.Series, n2: pd.Series) -> pd.Series:
    """Exact two-sided Mann-Whitney p-value; NULL where u is."""
    rows = zip(u.tolist(), n1.tolist(), n2.tolist())
    return pd.Series([None if pd.isna(a) else mann_whitney_exact(a, int(b), int(c)) for a, b, c in rows], dtype="float64")


def _t_quadrature(df: float, nodes: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Points s and weights for the mean of a function of sqrt(chi-square(df) / df).

    With s = u^4 the density is smooth at zero for every df of 1 or more.
    """
    x, w = np.polynomial.legendre.leggauss(nodes)
    reach = 10 / math.sqrt(df)
    low, high = max(0.0, 1 - reach) ** 0.25, (1 + reach) ** 0.25
    u, w = low + (x + 1) * (high - low) / 2, w * (high - low) / 2
    s = u**4
    log_density = math.log(2) + df / 2 * math.log(df / 2) - math.lgamma(df / 2) + (df - 1) * np.log(s) - df * s * s / 2
    return s, w * np.exp(log_density) * 4 * u**3


def _outside(limit: float, shift: float, s: np.ndarray, w: np.ndarray) -> float:
    """P(|T| > limit) for the noncentral t distribution with the given shift."""
    root = math.sqrt(2)
    tails = [math.erfc((limit * x - shift) / root) + math.erfc((limit * x + shift) / root) for x in s.tolist()]
    return float(np.dot(w, tails)) / 2


def _solve(rises, low: float, high: float) -> float:
    """Where an increasing function crosses zero, by bisection."""
    while rises(high) < 0:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if rises(middle) < 0 else (low, middle)
    return (low + high) / 2


@lru_cache(maxsize=4096)
def detectable_shift(df: float, alpha: float = 0.05, power: float = 0.8) -> float:
    """True difference, in standard errors, that a two-sided t-test finds with probability ``power``."""
    s, w = _t_quadrature(df)
    limit = _solve(lambda t: alpha - _outside(t, 0.0, s, w), 0.0, 4.0)
    return _solve(lambda shift: _outside(limit, shift, s, w) - power, 0.0, 4.0)


@F.pandas_udf(DoubleType())
def detectable_shift_of(df: pd.Series) -> pd.Series:
    """:func:`detectable_shift` of each row's degrees of freedom; NULL where they are."""
    return pd.Series([None if pd.isna(d) else detectable_shift(d) for d in df.tolist()], dtype="float64")
