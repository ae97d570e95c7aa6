"""How often the report's tests find a difference where there is none.

A control bucket's splits are divided into two halves many times, always in the same
way. Both halves saw the same page, so every difference the tests find is a false alarm.
The pooled values of two halves are the whole bucket in every division, so they are
ranked once, and all divisions are tested together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlift.config import ALPHA
from armlift.operators import stats

DIVISIONS = 200
#: Arms of a division: half A is tested against half B.
TEST_HALF, CONTROL_HALF = 0, 1


def halves(samples_long: DataFrame, divisions: int = DIVISIONS) -> DataFrame:
    """Every sample once per division, with the half that its split falls into and its rank in the bucket.

    A split is in half A if the first hexadecimal digit of the MD5 of
    ``division:split`` is below 8.
    """
    pool = ["bucket", "pplevel", "param"]
    filled = F.col("value").isNotNull()
    peers = F.count("*").over(Window.partitionBy(*pool, "value"))
    rank = F.rank().over(Window.partitionBy(*pool).orderBy(F.col("value").asc_nulls_last()))
    ranked = samples_long.where(F.col("split_id").isNotNull()).withColumnRenamed("test_bucket_id", "bucket")
    ranked = ranked.withColumns(
        {"ties": F.when(filled, peers), "midrank": F.when(filled, rank + (peers - 1) / 2.0).cast("double")}
    )
    dealt = ranked.withColumn("division", F.explode(F.sequence(F.lit(1), F.lit(divisions))))
    digit = F.substring(F.md5(F.concat_ws(":", "division", "split_id")), 1, 1)
    return dealt.withColumn("test_bucket_id", F.when(digit < "8", TEST_HALF).otherwise(CONTROL_HALF))


def false_alarm_rate(samples_long: DataFrame, divisions: int = DIVISIONS, alpha: float = ALPHA) -> DataFrame:
    """Per bucket, level and metric: how many divisions each test could judge, and how many it got wrong.

    ``samples_long`` holds the per-split totals of buckets whose traffic was all
    treated alike. As in the report, p-values are rounded to three decimals.
    """
    keys = ("bucket", "division")
    rows = halves(samples_long, divisions)
    comparisons = rows.groupBy("bucket", "pplevel", "param").agg(F.count("*").alias("samples"))
    grid = comparisons.select(
        "bucket",
        F.explode(F.sequence(F.lit(1), F.lit(divisions))).alias("division"),
        "pplevel",
        F.lit(CONTROL_HALF).alias("control_id"),
        F.lit(TEST_HALF).alias("test_id"),
        "param",
    )
    ranks = rows.where("value IS NOT NULL").select(
        *keys,
        "pplevel",
        F.lit(CONTROL_HALF).alias("control_id"),
        F.lit(TEST_HALF).alias("test_id"),
        "param",
        F.when(F.col("test_bucket_id") == TEST_HALF, "test").otherwise("control").alias("arm"),
        "midrank",
        "ties",
    )
    found = {
        "tt": stats.welch_t_test(stats.arm_summary(rows, keys), grid, keys),
        "mw": stats.mann_whitney_test(ranks, grid, keys),
    }
    result = comparisons.drop("samples")
    for name, tests in found.items():
        wrong = F.coalesce(stats.significance_flag(F.col("p_value"), alpha), F.lit(False))
        counts = tests.groupBy("bucket", "pplevel", "param").agg(
            F.count("p_value").alias(f"tested_{name}"), F.count_if(wrong).alias(f"false_{name}")
        )
        result = result.join(counts, ["bucket", "pplevel", "param"])
    return result.select(
        F.col("bucket").cast("int").alias("test_bucket_id"),
        "pplevel",
        "param",
        *(f"{kind}_{name}" for kind in ("tested", "false") for name in found),
        *(F.try_divide(f"false_{name}", f"tested_{name}").alias(f"rate_{name}") for name in found),
    )
