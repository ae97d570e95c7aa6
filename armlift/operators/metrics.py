"""Experiment metrics: the cube, the per-level roll-up and the long sample form.

The cube is one grouped aggregate over the facts: Spark aggregates partially
in every map task, so a bucket holding a third of the traffic costs no more
than any other. Everything after the cube works on at most
levels x buckets x (splits + 1) rows per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift import schemas
from armlift.config import LEVEL_NAMES, METRICS, WIDEST_LEVEL, ExperimentSpec
from armlift.functions.columns import checked_broadcast, digits_to_int, null_safe_sum

# Request-bucket pairs are broadcast to the facts only below this many rows.
REQUEST_BUCKETS_BROADCAST_MAX_ROWS = 1_000_000

CUBE_FLAGS = ("pp_do", "pp_km", "pp_market")


def spec_requests(spark: SparkSession, spec: ExperimentSpec, request_id: int = 0) -> DataFrame:
    """One analysis request as a one-row parameter table (the shape of analysis_requests)."""
    row = (
        request_id,
        list(spec.test_ids),
        list(spec.control_ids),
        spec.start_day,
        spec.end_day,
        spec.num_splits,
        spec.segment_geo_id,
    )
    return spark.createDataFrame([row], schemas.ANALYSIS_REQUESTS)


def cube_metric_columns() -> list[Column]:
    """The ten metrics of a cube cell, each a single-pass conditional aggregate.

    A conditional sum adds 0 for rows of the other channel and skips NULLs, so
    it is NULL only when every term is NULL.
    """
    is_cpc = F.col("click_type") == "cpc"
    is_cpa = F.col("click_type") == "cpa"
    zero = F.lit(0)
    t = schemas.METRIC_TYPES
    exprs = {
        "cpc_clicks_num": F.count_if(is_cpc),
        "cpa_clicks_num": F.count_if(is_cpa),
        "cpc_clicks_price": F.sum(F.when(is_cpc, F.col("click_price_rub")).otherwise(zero)),
        "cpc_orders_num": F.sum(F.when(is_cpc, F.col("orders_num")).otherwise(zero)),
        "cpa_orders_num": F.sum(F.when(is_cpa, F.col("orders_num")).otherwise(zero)),
        "cpa_order_is_billed_num": F.sum(F.when(is_cpa, F.col("order_is_billed")).otherwise(zero)),
        "cpa_order_is_billed_revenue": F.sum(F.when(is_cpa, F.col("revenue_is_billed_rub")).otherwise(zero)),
        "all_clicks_num": F.count(F.lit(1)),
        "all_money": F.coalesce(F.sum("click_price_rub"), zero) + F.coalesce(F.sum("revenue_is_billed_rub"), zero),
        "all_orders": F.coalesce(F.sum("orders_num"), zero),
    }
    return [exprs[m].cast(t[m]).alias(m) for m in METRICS]


def split_id_column(num_splits: Column | int) -> Column:
    """Slot folded into a split by remainder; NULL when the slot is missing or not digits.

    A split count below 1 has no splits, so every slot folds into NULL.
    """
    n = (num_splits if isinstance(num_splits, Column) else F.lit(num_splits)).cast("long")
    return F.when(n >= 1, F.try_mod(digits_to_int("test_bucket_split_id", "long"), n))


def bucket_id_column(facts: DataFrame | None = None) -> Column:
    """The membership's bucket as an integer: digits only, leading zeros merge.

    Stored facts hold it as ``bucket_id``, so that a filter on it reaches the scan.
    """
    if facts is not None and "bucket_id" in facts.columns:
        return F.col("bucket_id")
    return digits_to_int("test_bucket_id", "int")


def market_scope_filter(facts: DataFrame) -> DataFrame:
    """Fact rows of the widest placement level, the scope every cube is built on."""
    return facts.where(F.col(WIDEST_LEVEL))


def bucket_filter(facts: DataFrame, bucket_ids) -> DataFrame:
    """Rows whose membership bucket, read as an integer, is one of ``bucket_ids``.

    The bucket column becomes that integer, so '055410' and '55410' group
    together and non-numeric buckets drop out.
    """
    bucket = bucket_id_column(facts)
    return facts.where(bucket.isin(list(bucket_ids))).withColumn("test_bucket_id", bucket)


def segment_filter(facts: DataFrame, where: Column | None = None, geo_id: int | None = None) -> DataFrame:
    """Narrows the rows to a region and to a caller's condition, each its own filter.

    A condition can only narrow the rows: it is applied as a separate
    ``where``, never spliced into the other filters.
    """
    if geo_id is not None:
        facts = facts.where(F.col("geo_id") == F.lit(geo_id))
    if where is not None:
        facts = facts.where(where)
    return facts


def split_assignment(facts: DataFrame, num_splits: Column | int) -> DataFrame:
    """Adds ``split_id``: the membership slot folded into ``num_splits`` splits by remainder."""
    return facts.withColumn("split_id", split_id_column(num_splits))


def filter_experiment_facts(facts: DataFrame, spec: ExperimentSpec, where: Column | None = None) -> DataFrame:
    """Fact rows of one request: widest level, its days, buckets and segment, with their split."""
    df = market_scope_filter(facts).where(F.col("day").between(F.lit(spec.start_day), F.lit(spec.end_day)))
    df = segment_filter(df, where, spec.segment_geo_id)
    return split_assignment(bucket_filter(df, spec.bucket_ids()), spec.num_splits)


def normalize_types(cube: DataFrame) -> DataFrame:
    """Casts a cube read from elsewhere (a CSV or a remote query) to the declared cube types.

    The bucket becomes an integer, the flags booleans and each metric its
    declared numeric type; extra columns are kept.
    """
    typed = {
        "test_bucket_id": F.col("test_bucket_id").try_cast("int"),
        "split_id": F.col("split_id").try_cast("long"),
        **{flag: F.col(flag).cast("boolean") for flag in CUBE_FLAGS},
        **{m: F.col(m).cast(schemas.METRIC_TYPES[m]) for m in METRICS},
    }
    return cube.withColumns({name: expr for name, expr in typed.items() if name in cube.columns})


def experiment_cube(facts: DataFrame, spec: ExperimentSpec, where: Column | None = None) -> DataFrame:
    """Ten metrics per bucket, split and placement-flag combination of one request."""
    rows = filter_experiment_facts(facts, spec, where)
    return rows.groupBy("test_bucket_id", "split_id", *CUBE_FLAGS).agg(*cube_metric_columns())


WINDOW_KEYS = ("request_id", "end_day", "window_start")


def daily_cube(facts: DataFrame, spec: ExperimentSpec, where: Column | None = None, request_id: int = 0) -> DataFrame:
    """The experiment cube of one request, one set of cells per day, with the request's bounds."""
    rows = filter_experiment_facts(facts, spec, where).withColumns(
        {"request_id": F.lit(request_id), "_start": F.lit(spec.start_day), "_end": F.lit(spec.end_day)}
    )
    return rows.groupBy("request_id", "_start", "_end", "day", "test_bucket_id", "split_id", *CUBE_FLAGS).agg(
        *cube_metric_columns()
    )


def daily_request_cubes(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """The daily cube of every stored request, in one scan of the facts, with each request's bounds."""
    rows = tag_requests(facts, requests)
    return rows.groupBy("request_id", "_start", "_end", "day", "test_bucket_id", "split_id", *CUBE_FLAGS).agg(
        *cube_metric_columns()
    )


def _window_start(end_day: Column, request_start: Column, window_days: int | None) -> Column:
    return request_start if window_days is None else F.date_sub(end_day, window_days - 1)


def request_windows(requests: DataFrame, window_days: int | None = None) -> DataFrame:
    """One row per request and end day, keyed by :data:`WINDOW_KEYS`.

    ``window_days`` None grows each window from the request's first day; a
    number keeps the trailing ``window_days`` days, full windows only.
    """
    start, last = F.col("start_day"), F.col("end_day")
    first = start if window_days is None else F.date_add(start, window_days - 1)
    ends = requests.select("*", F.explode(F.when(first <= last, F.sequence(first, last))).alias("_end_day"))
    return ends.select(
        "request_id",
        F.col("_end_day").alias("end_day"),
        _window_start(F.col("_end_day"), F.col("start_day"), window_days).alias("window_start"),
        "test_ids",
        "control_ids",
        "num_splits",
        "segment_geo_id",
    )


def window_cubes(daily: DataFrame, window_days: int | None = None) -> DataFrame:
    """The cube of every analysis window of every request, keyed by :data:`WINDOW_KEYS`.

    Each daily cell is copied once to every end day whose window holds its day
    and the copies are summed. The daily cube is bounded by the requests (days
    x buckets x splits x flag combinations), so the copies never grow with the
    facts, and the facts are scanned once however many windows are analysed.
    A cube metric is NULL only when all its terms are, so summing daily cells
    while skipping NULLs gives the same cells as a cube over the whole window.
    """
    if window_days is None:
        lo, hi = F.col("day"), F.col("_end")
    else:
        lo = F.greatest(F.col("day"), F.date_add(F.col("_start"), window_days - 1))
        hi = F.least(F.date_add(F.col("day"), window_days - 1), F.col("_end"))
    expanded = daily.select("*", F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("end_day"))
    expanded = expanded.withColumn("window_start", _window_start(F.col("end_day"), F.col("_start"), window_days))
    t = schemas.METRIC_TYPES
    return expanded.groupBy(*WINDOW_KEYS, "test_bucket_id", "split_id", *CUBE_FLAGS).agg(
        *[F.sum(m).cast(t[m]).alias(m) for m in METRICS]
    )


def tag_requests(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Fact rows of every request they belong to, with ``request_id`` and ``split_id``.

    The requests are exploded into (request, bucket) pairs and joined to the
    facts on the integer bucket, an equi-join against a small broadcast side,
    so a fact row is read once however many requests name its bucket.
    """
    pairs = requests.select(
        "request_id",
        F.explode(F.array_distinct(F.concat("test_ids", "control_ids"))).alias("test_bucket_id"),
        F.col("start_day").alias("_start"),
        F.col("end_day").alias("_end"),
        F.col("num_splits").alias("_splits"),
        F.col("segment_geo_id").alias("_segment"),
    )
    pairs = checked_broadcast(pairs, REQUEST_BUCKETS_BROADCAST_MAX_ROWS)
    # The days of all requests together bound the stored days that are read.
    first, last = (requests.select(f(c)).scalar() for f, c in ((F.min, "start_day"), (F.max, "end_day")))
    facts = facts.where((F.col("day") >= first) & (F.col("day") <= last))
    rows = market_scope_filter(facts).withColumn("test_bucket_id", bucket_id_column(facts))
    rows = rows.where(F.col("test_bucket_id").isNotNull()).join(pairs, "test_bucket_id")
    rows = rows.where(F.col("day").between(F.col("_start"), F.col("_end"))).where(
        F.col("_segment").isNull() | (F.col("geo_id") == F.col("_segment"))
    )
    return rows.withColumn("split_id", split_id_column(F.col("_splits")))


def request_cubes(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """The experiment cube of every request, in one scan of the facts."""
    rows = tag_requests(facts, requests)
    return rows.groupBy("request_id", "test_bucket_id", "split_id", *CUBE_FLAGS).agg(*cube_metric_columns())


def level_rollup(cube: DataFrame, keys: tuple[str, ...] = (), levels: tuple[str, ...] = LEVEL_NAMES) -> DataFrame:
    """Per-split totals of each bucket at each placement level: the test samples.

    Each cube row is expanded into the levels whose flag it carries, then one
    aggregate sums per (level, bucket, split). A sum is NULL as soon as one of
    its terms is NULL. Splits without rows are absent, never zero.
    """
    level_names = F.array(*[F.when(F.col(name), F.lit(name)) for name in levels])
    expanded = cube.select("*", F.explode(level_names).alias("pplevel")).where(F.col("pplevel").isNotNull())
    t = schemas.METRIC_TYPES
    return expanded.groupBy(*keys, "pplevel", "test_bucket_id", "split_id").agg(
        *[null_safe_sum(m).cast(t[m]).alias(m) for m in METRICS]
    )


def level_filter(cube: DataFrame, level: str) -> DataFrame:
    """Cube rows whose placement flag ``level`` is set."""
    return cube.where(F.col(level))


def arm_sample(samples_long: DataFrame, bucket_id: int, metric: str) -> DataFrame:
    """The per-split values of one bucket and metric from the long samples, one row per split."""
    return samples_long.where((F.col("test_bucket_id") == F.lit(bucket_id)) & (F.col("param") == F.lit(metric)))


def unpivot_metrics(samples: DataFrame, keys: tuple[str, ...] = (), metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """Long form of the samples: one row per metric with its exact value."""
    wide = samples.select(
        *keys,
        "pplevel",
        "test_bucket_id",
        "split_id",
        *[F.col(m).cast(schemas.SAMPLE_VALUE).alias(m) for m in metrics],
    )
    return wide.unpivot([*keys, "pplevel", "test_bucket_id", "split_id"], list(metrics), "param", "value")
