"""Scans of the input tables, always with a declared schema.

Each input is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading with
the declared schema keeps types stable across files and lets the Parquet
reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armlift import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one input table with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cart_log")


def scan_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


def scan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_log")


def scan_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conversion_rates")


def scan_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conversion_rate_history")


def scan_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_registry")


def scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analysis_requests")


def stage_temp_table(df: DataFrame, name: str) -> DataFrame:
    """Publishes an intermediate result under a session-scoped name for SQL users."""
    df.createOrReplaceTempView(name)
    return df
