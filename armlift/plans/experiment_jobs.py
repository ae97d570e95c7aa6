"""Experiment analysis jobs, each a function of (spark, data_dir) returning a DataFrame.

The single-request jobs analyse ``STANDARD_EXPERIMENT`` (or the variant named
in the function); the request jobs read every stored analysis request and
handle them all in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.config import BOX_METRICS, ExperimentSpec
from armlift.operators import deep_reports, metrics, report, stats
from armlift.plans.inputs import (
    FACT_BUILD_CTES_SQL,
    FIFTY_SPLIT_EXPERIMENT,
    HOME_REGION_EXPERIMENT,
    STANDARD_EXPERIMENT,
    digits_int_sql,
    fact_table,
)
from armlift.plans.storage_jobs import cached_experiment_cube
from armlift.sources import tables

SAMPLE_KEYS = ("request_id",)


def _spec_samples(spark: SparkSession, data_dir: str, spec: ExperimentSpec = STANDARD_EXPERIMENT):
    cube = report.spec_cube(fact_table(spark, data_dir), spec)
    grid = stats.comparison_grid(metrics.spec_requests(spark, spec), SAMPLE_KEYS)
    return report.samples_long(cube), grid


def experiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten metrics per bucket, split and placement flags of the standard experiment."""
    return metrics.experiment_cube(fact_table(spark, data_dir), STANDARD_EXPERIMENT)


def level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-split totals of each bucket at each placement level."""
    cube = metrics.experiment_cube(fact_table(spark, data_dir), STANDARD_EXPERIMENT)
    return metrics.level_rollup(cube)


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roll-up samples in long form, one row per metric."""
    cube = metrics.experiment_cube(fact_table(spark, data_dir), STANDARD_EXPERIMENT)
    return metrics.unpivot_metrics(metrics.level_rollup(cube))


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample size, means and variance of each bucket's per-split totals."""
    samples, _ = _spec_samples(spark, data_dir)
    return stats.arm_summary(samples, SAMPLE_KEYS).drop("request_id")


def pooled_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midranks of every value within the pooled samples of each comparison."""
    samples, grid = _spec_samples(spark, data_dir)
    ranks = stats.pooled_midranks(samples, grid, SAMPLE_KEYS)
    return ranks.select(
        "pplevel",
        F.col("control_id").cast("int"),
        F.col("test_id").cast("int"),
        "param",
        "arm",
        "split_id",
        "value",
        "midrank",
    )


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of test against control per level, pair and metric."""
    samples, grid = _spec_samples(spark, data_dir)
    out = stats.welch_t_test(stats.arm_summary(samples, SAMPLE_KEYS), grid, SAMPLE_KEYS)
    return out.select(
        "pplevel",
        F.col("control_id").cast("int"),
        F.col("test_id").cast("int"),
        "param",
        "n_test",
        "n_control",
        "t",
        "df",
        "p_value",
    )


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided Mann-Whitney test of test against control per level, pair and metric."""
    samples, grid = _spec_samples(spark, data_dir)
    ranks = stats.pooled_midranks(samples, grid, SAMPLE_KEYS)
    out = stats.mann_whitney_test(ranks, grid, SAMPLE_KEYS)
    return out.select(
        "pplevel",
        F.col("control_id").cast("int"),
        F.col("test_id").cast("int"),
        "param",
        "n_test",
        "n_control",
        "u",
        "exact",
        "p_value",
    )


def stored_report(spark: SparkSession, data_dir: str, spec: ExperimentSpec) -> DataFrame:
    """The report of ``spec``, from its stored cube when one fits the data."""
    cube = cached_experiment_cube(spark, data_dir, spec).withColumn("request_id", F.lit(0))
    return report.report_from_cube(cube, metrics.spec_requests(spark, spec)).select(*report.REPORT_COLUMNS)


def analyze_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard experiment report: 3 levels x 2 controls x 2 tests x 10 metrics."""
    return stored_report(spark, data_dir, STANDARD_EXPERIMENT)


def analyze_experiment_home_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report restricted to home-region traffic, applied before grouping."""
    return stored_report(spark, data_dir, HOME_REGION_EXPERIMENT)


def analyze_experiment_fifty_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with slots folded into 50 splits."""
    return stored_report(spark, data_dir, FIFTY_SPLIT_EXPERIMENT)


def report_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard report as of each day of its window, each window growing from the first day."""
    return report.report_stability(spark, fact_table(spark, data_dir), STANDARD_EXPERIMENT)


def request_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored request's report as of each day of its window, each window growing from its first day."""
    return report.request_stability(fact_table(spark, data_dir), tables.scan_requests(spark, data_dir))


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard report with each row's position in the listed order."""
    return report.ordered_report(spark, fact_table(spark, data_dir), STANDARD_EXPERIMENT)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of spend, clicks and orders per bucket and level."""
    samples, _ = _spec_samples(spark, data_dir)
    return stats.box_summary(samples, SAMPLE_KEYS, BOX_METRICS).drop("request_id")


def analyze_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports for every stored analysis request in one result."""
    return report.analyze_experiments(fact_table(spark, data_dir), tables.scan_requests(spark, data_dir))


def request_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment cube of every stored analysis request."""
    return metrics.request_cubes(fact_table(spark, data_dir), tables.scan_requests(spark, data_dir))


def request_box_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers for every bucket of every stored request."""
    cube = metrics.request_cubes(fact_table(spark, data_dir), tables.scan_requests(spark, data_dir))
    return report.box_summaries(cube)


def ratio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios such as price per click of every stored request, test against control."""
    return deep_reports.ratio_report(fact_table(spark, data_dir), tables.scan_requests(spark, data_dir))


def region_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions in which the test buckets of a stored request differ from control."""
    return deep_reports.region_effects(fact_table(spark, data_dir), tables.scan_requests(spark, data_dir))


def significance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, level and pair: metrics found significant by each test."""
    return report.significance_summary(analyze_experiments(spark, data_dir))


# DuckDB reference SQL of the jobs above, over the input tables as views.

_NULL_SAFE = {
    "cpc_clicks_num": "BIGINT",
    "cpa_clicks_num": "BIGINT",
    "cpc_clicks_price": "DECIMAL(30,2)",
    "cpc_orders_num": "DECIMAL(28,8)",
    "cpa_orders_num": "BIGINT",
    "cpa_order_is_billed_num": "BIGINT",
    "cpa_order_is_billed_revenue": "DECIMAL(31,2)",
    "all_clicks_num": "BIGINT",
    "all_money": "DECIMAL(32,2)",
    "all_orders": "DECIMAL(28,8)",
}

CUBE_METRICS_SQL = """
  count(*) FILTER (WHERE click_type = 'cpc') AS cpc_clicks_num,
  count(*) FILTER (WHERE click_type = 'cpa') AS cpa_clicks_num,
  CAST(sum(CASE WHEN click_type = 'cpc' THEN click_price_rub ELSE 0 END) AS DECIMAL(30,2)) AS cpc_clicks_price,
  CAST(sum(CASE WHEN click_type = 'cpc' THEN orders_num ELSE 0 END) AS DECIMAL(28,8)) AS cpc_orders_num,
  CAST(sum(CASE WHEN click_type = 'cpa' THEN orders_num ELSE 0 END) AS BIGINT) AS cpa_orders_num,
  CAST(sum(CASE WHEN click_type = 'cpa' THEN order_is_billed ELSE 0 END) AS BIGINT) AS cpa_order_is_billed_num,
  CAST(sum(CASE WHEN click_type = 'cpa' THEN revenue_is_billed_rub ELSE 0 END) AS DECIMAL(31,2))
    AS cpa_order_is_billed_revenue,
  count(*) AS all_clicks_num,
  CAST(coalesce(sum(click_price_rub), 0) + coalesce(sum(revenue_is_billed_rub), 0) AS DECIMAL(32,2)) AS all_money,
  CAST(coalesce(sum(orders_num), 0) AS DECIMAL(28,8)) AS all_orders"""


def _spec_cube_ctes(spec: ExperimentSpec) -> str:
    """CTEs ``cube``, ``rollup`` and ``samples`` of one request, after the fact build."""
    segment = "" if spec.segment_geo_id is None else f" AND geo_id = {spec.segment_geo_id}"
    ids = ", ".join(str(b) for b in spec.bucket_ids())
    return f""",
cube_rows AS (
  SELECT *, {digits_int_sql("test_bucket_id")} AS bucket,
         CASE WHEN regexp_full_match(test_bucket_split_id, '[0-9]+')
              THEN TRY_CAST(test_bucket_split_id AS BIGINT) % {spec.num_splits} END AS split_id
  FROM facts
  WHERE pp_market AND day BETWEEN DATE '{spec.start_day}' AND DATE '{spec.end_day}'{segment}
),
cube AS (
  SELECT bucket AS test_bucket_id, split_id, pp_do, pp_km, pp_market,{CUBE_METRICS_SQL}
  FROM cube_rows WHERE bucket IN ({ids})
  GROUP BY bucket, split_id, pp_do, pp_km, pp_market
),
{_ROLLUP_AND_SAMPLES_CTES}"""


def _rollup_select(level: str, keys: str) -> str:
    sums = ",\n    ".join(
        f"CAST(CASE WHEN count({m}) = count(*) THEN sum({m}) END AS {t}) AS {m}" for m, t in _NULL_SAFE.items()
    )
    return f"""  SELECT {keys}'{level}' AS pplevel, test_bucket_id, split_id,
    {sums}
  FROM cube WHERE {level} GROUP BY {keys}test_bucket_id, split_id"""


def _rollup_and_samples(keys: str) -> str:
    rollup = "\n  UNION ALL\n".join(_rollup_select(level, keys) for level in ("pp_do", "pp_km", "pp_market"))
    samples = "\n  UNION ALL\n".join(
        f"  SELECT {keys}pplevel, test_bucket_id, split_id, '{m}' AS param, CAST({m} AS DECIMAL(38,8)) AS value"
        f" FROM rollup"
        for m in _NULL_SAFE
    )
    return f"rollup AS (\n{rollup}\n),\nsamples AS (\n{samples}\n)"


_ROLLUP_AND_SAMPLES_CTES = _rollup_and_samples("")

_ARM_SUMMARY_SELECT = """
  SELECT {keys}pplevel, test_bucket_id, param, count(*) AS n_samples, count(value) AS n_values,
         CASE WHEN count(value) = count(*) THEN CAST(sum(value) AS DOUBLE) / count(*) END AS mean,
         CAST(sum(value) AS DOUBLE) / count(value) AS mean_non_null,
         var_samp(CAST(value AS DOUBLE)) AS var_samp
  FROM samples GROUP BY {keys}pplevel, test_bucket_id, param"""


def _pairs_and_grid(spec: ExperimentSpec) -> str:
    pairs = ", ".join(f"({c}, {t})" for c in dict.fromkeys(spec.control_ids) for t in dict.fromkeys(spec.test_ids))
    params = ", ".join(f"('{m}')" for m in _NULL_SAFE)
    return f""",
pairs AS (SELECT * FROM (VALUES {pairs}) p(control_id, test_id)),
grid AS (
  SELECT l.pplevel, p.control_id, p.test_id, m.param
  FROM (VALUES ('pp_do'), ('pp_km'), ('pp_market')) l(pplevel), pairs p, (VALUES {params}) m(param)
),
arms AS ({_ARM_SUMMARY_SELECT.format(keys="")}
)"""


_WELCH_CTES = """,
welch_inputs AS (
  SELECT g.pplevel, g.control_id, g.test_id, g.param,
         coalesce(t.n_values, 0) AS n_test, coalesce(c.n_values, 0) AS n_control,
         t.mean_non_null AS m1, c.mean_non_null AS m2,
         t.var_samp / t.n_values AS a, c.var_samp / c.n_values AS b
  FROM grid g
  LEFT JOIN arms t ON t.pplevel = g.pplevel AND t.param = g.param AND t.test_bucket_id = g.test_id
  LEFT JOIN arms c ON c.pplevel = g.pplevel AND c.param = g.param AND c.test_bucket_id = g.control_id
),
welch AS (
  SELECT *,
         CASE WHEN n_test >= 2 AND n_control >= 2 AND a + b > 0 THEN (m1 - m2) / sqrt(a + b) END AS t,
         CASE WHEN n_test >= 2 AND n_control >= 2 AND a + b > 0
              THEN (a + b) * (a + b) / (a * a / (n_test - 1) + b * b / (n_control - 1)) END AS df
  FROM welch_inputs
),
welch_integral AS (
  SELECT pplevel, control_id, test_id, param,
         sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
             * pow(cos(i * atan(abs(t) / sqrt(df)) / 2000.0), df - 1))
           * atan(abs(t) / sqrt(df)) / 2000.0 / 3.0 AS integral
  FROM welch, range(2001) r(i)
  WHERE t IS NOT NULL
  GROUP BY pplevel, control_id, test_id, param, t, df
),
welch_p AS (
  SELECT w.*, 1 - 2 * exp(lgamma((w.df + 1) / 2) - lgamma(w.df / 2)) / sqrt(pi()) * i.integral AS p_value
  FROM welch w LEFT JOIN welch_integral i USING (pplevel, control_id, test_id, param)
)"""

_POOLED_CTES = """,
pooled AS (
  SELECT s.pplevel, p.control_id, p.test_id, s.param, 'test' AS arm, s.split_id, s.value
  FROM samples s JOIN pairs p ON s.test_bucket_id = p.test_id WHERE s.value IS NOT NULL
  UNION ALL
  SELECT s.pplevel, p.control_id, p.test_id, s.param, 'control' AS arm, s.split_id, s.value
  FROM samples s JOIN pairs p ON s.test_bucket_id = p.control_id WHERE s.value IS NOT NULL
),
midranks AS (
  SELECT pplevel, control_id, test_id, param, arm, split_id, CAST(value AS DOUBLE) AS value,
         CAST(rank() OVER (PARTITION BY pplevel, control_id, test_id, param ORDER BY value)
              + (count(*) OVER (PARTITION BY pplevel, control_id, test_id, param, value) - 1) / 2.0 AS DOUBLE)
           AS midrank
  FROM pooled
)"""


def _box_select(keys: str, metrics: tuple[str, ...]) -> str:
    names = ", ".join(f"'{m}'" for m in metrics)
    return f""",
box_values AS (
  SELECT {keys}pplevel, test_bucket_id, param, CAST(value AS DOUBLE) AS v FROM samples WHERE param IN ({names})
),
box_quartiles AS (
  SELECT {keys}pplevel, test_bucket_id, param, count(v) AS n,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM box_values GROUP BY {keys}pplevel, test_bucket_id, param
)
SELECT {keys}pplevel, test_bucket_id, param, n,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low, q1, median, q3,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       CASE WHEN n > 0 THEN coalesce(list_sort(list(v) FILTER (WHERE v < q1 - 1.5 * (q3 - q1)
                                                         OR v > q3 + 1.5 * (q3 - q1))), []::DOUBLE[]) END
         AS outliers
FROM box_quartiles JOIN box_values USING ({keys}pplevel, test_bucket_id, param)
GROUP BY {keys}pplevel, test_bucket_id, param, n, q1, median, q3"""


_STANDARD = f"WITH {FACT_BUILD_CTES_SQL}" + _spec_cube_ctes(STANDARD_EXPERIMENT)

# CTEs cube, rollup and samples of the standard experiment, after the fact build.
STANDARD_CUBE_CTES_SQL = _STANDARD

EXPERIMENT_CUBE_SQL = _STANDARD + "\nSELECT * FROM cube"

LEVEL_ROLLUP_SQL = _STANDARD + "\nSELECT * FROM rollup"

UNPIVOT_METRICS_SQL = _STANDARD + "\nSELECT * FROM samples"

ARM_SUMMARY_SQL = _STANDARD + _pairs_and_grid(STANDARD_EXPERIMENT) + "\nSELECT * FROM arms"

POOLED_MIDRANKS_SQL = _STANDARD + _pairs_and_grid(STANDARD_EXPERIMENT) + _POOLED_CTES + "\nSELECT * FROM midranks"

WELCH_T_TEST_SQL = (
    _STANDARD
    + _pairs_and_grid(STANDARD_EXPERIMENT)
    + _WELCH_CTES
    + """
SELECT pplevel, CAST(control_id AS INTEGER) AS control_id, CAST(test_id AS INTEGER) AS test_id, param,
       CAST(n_test AS BIGINT) AS n_test, CAST(n_control AS BIGINT) AS n_control, t, df, p_value
FROM welch_p"""
)

BOX_SUMMARY_SQL = _STANDARD + _box_select("", BOX_METRICS)

_REQUEST_CUBE_CTES = f"""WITH {FACT_BUILD_CTES_SQL},
request_buckets AS (
  SELECT request_id, unnest(list_distinct(list_concat(test_ids, control_ids))) AS bucket,
         start_day, end_day, num_splits, segment_geo_id
  FROM analysis_requests
),
cube_rows AS (
  SELECT f.*, r.request_id,
         CASE WHEN regexp_full_match(f.test_bucket_split_id, '[0-9]+') AND r.num_splits >= 1
              THEN TRY_CAST(f.test_bucket_split_id AS BIGINT) % r.num_splits END AS split_id,
         r.bucket
  FROM facts f JOIN request_buckets r ON {digits_int_sql("f.test_bucket_id")} = r.bucket
  WHERE f.pp_market AND f.day BETWEEN r.start_day AND r.end_day
    AND (r.segment_geo_id IS NULL OR f.geo_id = r.segment_geo_id)
),
cube AS (
  SELECT request_id, bucket AS test_bucket_id, split_id, pp_do, pp_km, pp_market,{CUBE_METRICS_SQL}
  FROM cube_rows
  GROUP BY request_id, bucket, split_id, pp_do, pp_km, pp_market
),
{_rollup_and_samples("request_id, ")}"""

REQUEST_CUBES_SQL = _REQUEST_CUBE_CTES + "\nSELECT * FROM cube"

REQUEST_BOX_SUMMARIES_SQL = _REQUEST_CUBE_CTES + _box_select("request_id, ", BOX_METRICS)
