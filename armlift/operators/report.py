"""The experiment report: cube, roll-up, samples and tests as one plan.

``analyze_experiments`` handles any number of stored requests in one scan of
the facts; ``analyze_experiment`` is the same plan for one request given as
an :class:`~armlift.config.ExperimentSpec`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.config import BOX_METRICS, ExperimentSpec
from armlift.operators import metrics, stats
from armlift.session import cut_lineage

REPORT_COLUMNS = [
    "pplevel",
    "control_id",
    "test_id",
    "param",
    "control_mean",
    "test_mean",
    "delta",
    "rate",
    "p_value_tt",
    "p_value_mw",
    "stat_significant_tt",
    "stat_significant_mw",
]

KEYS = ("request_id",)


def spec_cube(facts: DataFrame, spec: ExperimentSpec, where: Column | None = None, request_id: int = 0) -> DataFrame:
    """The cube of one request, tagged with a request id so the keyed operators apply."""
    return metrics.experiment_cube(facts, spec, where).withColumn("request_id", F.lit(request_id))


def samples_long(cube: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Per-level samples of a request-keyed cube, in long form.

    The samples hold one row per request, level, bucket, split and metric, a
    size set by the requests and not by the data. They are stored once so
    the statistics branches that all read them do not each rebuild the
    facts.
    """
    return cut_lineage(metrics.unpivot_metrics(metrics.level_rollup(cube, keys), keys))


def report_from_cube(cube: DataFrame, requests: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Report rows with the request keys and grid positions, from a cube keyed the same way."""
    grid = stats.comparison_grid(requests, keys)
    return stats.experiment_report(samples_long(cube, keys), grid, keys)


def analyze_experiments(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Reports for every request, each with its own arms, days, splits and segment.

    Requests never share samples: a bucket named by two requests is analysed
    separately under each.
    """
    report = report_from_cube(metrics.request_cubes(facts, requests), requests)
    return report.select("request_id", *REPORT_COLUMNS)


STABILITY_COLUMNS = ["end_day", "window_start", "window_days", *REPORT_COLUMNS]


def _stability(daily: DataFrame, requests: DataFrame, window_days: int | None) -> DataFrame:
    keys = metrics.WINDOW_KEYS
    windows = metrics.request_windows(requests, window_days)
    report = report_from_cube(metrics.window_cubes(daily, window_days), windows, keys)
    return report.withColumn("window_days", F.datediff("end_day", "window_start") + 1)


def report_stability(
    spark: SparkSession,
    facts: DataFrame,
    spec: ExperimentSpec,
    where: Column | None = None,
    window_days: int | None = None,
) -> DataFrame:
    """The report of ``spec`` recomputed for every end day of its window, to see when a lift settles.

    With ``window_days`` None each window runs from the first day to the end
    day; with a number it is the trailing ``window_days`` days, full windows
    only. One daily cube is summed into every window's cube, so the facts
    are read once, and all windows go through the keyed report together.
    """
    daily = metrics.daily_cube(facts, spec, where)
    return _stability(daily, metrics.spec_requests(spark, spec), window_days).select(*STABILITY_COLUMNS)


def request_stability(facts: DataFrame, requests: DataFrame, window_days: int | None = None) -> DataFrame:
    """:func:`report_stability` for every stored request, each over its own days, arms, splits and segment."""
    daily = metrics.daily_request_cubes(facts, requests)
    return _stability(daily, requests, window_days).select("request_id", *STABILITY_COLUMNS)


def _spec_report(spark: SparkSession, facts: DataFrame, spec: ExperimentSpec, where: Column | None) -> DataFrame:
    requests = metrics.spec_requests(spark, spec)
    return report_from_cube(spec_cube(facts, spec, where), requests)


def analyze_experiment(
    spark: SparkSession, facts: DataFrame, spec: ExperimentSpec, where: Column | None = None
) -> DataFrame:
    """Every test bucket against every control bucket, on ten metrics at three levels."""
    return _spec_report(spark, facts, spec, where).select(*REPORT_COLUMNS)


def ordered_report(spark: SparkSession, facts: DataFrame, spec: ExperimentSpec, where: Column | None = None):
    """The report with ``row_no``: by level, then control, test and metric in listed order.

    The position is computed from the list positions, so no global sort or
    single-partition window is needed.
    """
    report = _spec_report(spark, facts, spec, where)
    return report.select(report_order().alias("row_no"), *REPORT_COLUMNS)


def report_order() -> Column:
    """1-based position of a report row: by level, then control, test and metric in listed order.

    Computed from the list positions the comparison grid carries, so no
    global sort or single-partition window is needed.
    """
    row_no = (
        ((F.col("level_pos") * F.col("n_controls") + F.col("control_pos")) * F.col("n_tests") + F.col("test_pos"))
        * F.lit(len(metrics.METRICS))
        + F.col("param_pos")
        + 1
    )
    return row_no.cast("int")


def stack_results(*frames: DataFrame) -> DataFrame:
    """Appends report parts with the same columns into one result (by name, not position)."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def box_summaries(cube: DataFrame, metric_names: tuple[str, ...] = BOX_METRICS) -> DataFrame:
    """Box-plot numbers per request, level, bucket and metric of a request-keyed cube."""
    return stats.box_summary(samples_long(cube), KEYS, metric_names)


def significance_summary(report: DataFrame) -> DataFrame:
    """Per request, level and pair: how many metrics each test finds significant."""
    both = F.col("stat_significant_tt") & F.col("stat_significant_mw")
    undefined = F.col("p_value_tt").isNull() | F.col("p_value_mw").isNull()
    return report.groupBy("request_id", "pplevel", "control_id", "test_id").agg(
        F.count_if(F.coalesce(F.col("stat_significant_tt"), F.lit(False))).alias("significant_tt"),
        F.count_if(F.coalesce(F.col("stat_significant_mw"), F.lit(False))).alias("significant_mw"),
        F.count_if(undefined).alias("undefined_tests"),
        F.sort_array(F.collect_list(F.when(F.coalesce(both, F.lit(False)), F.col("param")))).alias("both"),
    )
