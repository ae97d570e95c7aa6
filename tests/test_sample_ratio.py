"""Sample-ratio check against a brute-force count and closed-form chi-square tails."""

from __future__ import annotations

import datetime as dt
import math
import random
import os

import pytest
from compare import spark_vs_sql

from armlift.functions.distributions import chi_square_p_value
from armlift.operators import monitoring
from armlift.plans import monitoring_jobs

D1 = dt.date(2024, 3, 4)
D2 = dt.date(2024, 3, 5)
LATE = dt.date(2024, 3, 20)

# Made-up registry: two balanced experiments, one with a bucket that never shows up,
# a single-bucket experiment (no test possible) and one planning zero traffic for a bucket.
REGISTRY = [
    (10, 1, "control", "a", 0.5, D1, D2),
    (11, 1, "test", "a", 0.5, D1, D2),
    (20, 2, "control", "b", 0.3, D1, None),
    (21, 2, "test", "b", 0.3, D1, None),
    (22, 2, "test", "b", 0.3, D1, None),
    (30, 3, "control", "c", 0.4, D1, None),
    (40, 4, "control", "d", 0.0, D1, None),
    (41, 4, "test", "d", 0.5, D1, None),
]
REGISTRY_COLUMNS = ["bucket_id", "experiment_id", "role", "title", "traffic_share", "started", "ended"]


def _made_up_events():
    """Made-up clean events: membership lists of bucket,flag,slot tokens."""
    carts, clicks = [], []
    for i in range(60):
        carts.append((f"c{i}", D1, "10,0,1;20,0,2"))
    for i in range(10):
        clicks.append((f"k{i}", D2, "011,0,3;21,0,4"))
    # The same bucket twice in one event counts once; a day after the experiment ended does not count.
    clicks.append(("k-dup", D2, "11,0,1;11,0,2"))
    clicks.append(("k-late", LATE, "11,0,1;41,0,1"))
    # A shared event id in the other log is a different event; a non-numeric bucket is ignored.
    carts.append(("k0", D2, "20,0,1;x7,0,1;30,0,1;40,0,1"))
    return carts, clicks


def _brute_force(carts, clicks):
    seen: dict[int, set] = {}
    active = {b: (s, e) for b, _, _, _, _, s, e in REGISTRY}
    for log, rows in (("cpa", carts), ("cpc", clicks)):
        for event_id, day, buckets in rows:
            for token in buckets.split(";"):
                head = token.split(",")[0]
                if not head.isdigit() or int(head) not in active:
                    continue
                start, end = active[int(head)]
                if day >= start and (end is None or day <= end):
                    seen.setdefault(int(head), set()).add((log, event_id))
    out = {}
    for exp in sorted({e for _, e, *_ in REGISTRY}):
        rows = [(b, share) for b, e, _, _, share, _, _ in REGISTRY if e == exp]
        observed = {b: len(seen.get(b, ())) for b, _ in rows}
        total = sum(observed.values())
        weight = sum(s for _, s in rows)
        expected = {b: total * s / weight for b, s in rows}
        chi = None
        if all(v > 0 for v in expected.values()):
            chi = sum((observed[b] - expected[b]) ** 2 / expected[b] for b, _ in rows)
        for b, _ in rows:
            out[b] = (exp, observed[b], expected[b], chi, len(rows) - 1)
    return out


def test_sample_ratio_matches_brute_force(spark):
    carts, clicks = _made_up_events()
    cart_df = spark.createDataFrame(carts, ["event_id", "day", "test_buckets"])
    click_df = spark.createDataFrame(clicks, ["event_id", "day", "test_buckets"])
    registry = spark.createDataFrame(REGISTRY, REGISTRY_COLUMNS)
    got = {r.bucket_id: r for r in monitoring.sample_ratio_mismatch(cart_df, click_df, registry).collect()}
    want = _brute_force(carts, clicks)
    assert set(got) == set(want)
    for bucket, (exp, observed, expected, chi, df) in want.items():
        row = got[bucket]
        assert (row.experiment_id, row.observed, row.df) == (exp, observed, df)
        assert row.expected == pytest.approx(expected)
        if chi is None or df < 1:
            assert row.p_value is None and row.mismatch is None
        else:
            assert row.chi_square == pytest.approx(chi)
            scaled = chi / row.dispersion
            closed = math.erfc(math.sqrt(scaled / 2)) if df == 1 else math.exp(-scaled / 2)
            assert row.p_value == pytest.approx(closed, rel=1e-9)
    assert (got[10].observed, got[11].observed, got[22].observed) == (60, 11, 0)
    assert got[10].dispersion > 1 and got[40].chi_square is None


def test_sample_ratio_allows_for_users_with_many_events(spark):
    """Made-up users bring fifty events each: a balanced split passes, a broken one is caught."""
    registry = spark.createDataFrame([r for r in REGISTRY if r[1] == 1], REGISTRY_COLUMNS)
    none = spark.createDataFrame([], "day date, test_buckets string")
    rng = random.Random(8)
    flagged = []
    for share in [0.5] * 12 + [0.8]:
        users = [(D1, f"{10 if rng.random() < share else 11},0,{rng.randrange(100)}") for _ in range(800)]
        clicks = spark.createDataFrame([u for u in users for _ in range(50)], "day date, test_buckets string")
        flagged.append(monitoring.sample_ratio_mismatch(none, clicks, registry).first().mismatch)
    assert flagged == [False] * 12 + [True]


def test_chi_square_tail_closed_forms(spark):
    closed = {
        0: lambda x: None,
        1: lambda x: math.erfc(math.sqrt(x / 2)),
        2: lambda x: math.exp(-x / 2),
        4: lambda x: math.exp(-x / 2) * (1 + x / 2),
    }
    cases = [(x, df) for x in (0.0, 0.5, 2.0, 7.3, 40.0) for df in closed]
    rows = spark.createDataFrame([*cases, (float("nan"), 3)], "x double, df int")
    for row in rows.withColumn("p", chi_square_p_value("x", "df")).collect():
        expected = closed[row.df](row.x) if row.df in closed else None
        assert row.p == (expected if expected is None else pytest.approx(expected, rel=1e-9))


def test_sample_ratio_on_tables(spark, small_dir):
    rows = monitoring_jobs.sample_ratio_mismatch(spark, small_dir).collect()
    registry = spark.read.parquet(f"{small_dir}/experiment_registry.parquet").count()
    assert len(rows) == registry == len({r.bucket_id for r in rows})
    by_exp: dict[int, list] = {}
    for r in rows:
        by_exp.setdefault(r.experiment_id, []).append(r)
    for members in by_exp.values():
        assert sum(r.expected_share for r in members) == pytest.approx(1.0)
        assert sum(r.expected for r in members) == pytest.approx(sum(r.observed for r in members))
        assert len({r.chi_square for r in members}) == 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sample_ratio_counts_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = monitoring_jobs.sample_ratio_mismatch(spark, path).select(
        "experiment_id", "bucket_id", "observed", "expected", "chi_square", "df"
    )
    problems = spark_vs_sql(got, monitoring_jobs.SAMPLE_RATIO_COUNTS_SQL, path, rel=1e-9)
    assert not problems, "\n".join(problems)
