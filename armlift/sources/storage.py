"""Stored tables on shared storage: the fact table, quarantines and their markers.

A write counts as complete once Spark's job commit has written ``_SUCCESS``
into the folder; readers refuse a folder without it, so a stopped job is
never read half-written, and rerunning the job replaces the folder whole.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlift import schemas
from armlift.config import LEVEL_NAMES

SUCCESS_MARKER = "_SUCCESS"
PUBLISHED = "version string, path string, published_at long"


class IncompleteTableError(RuntimeError):
    """Raised when a stored table has no completed write."""


def dataset_key(data_dir: str) -> str:
    """A short stable folder name for the tables derived from one input folder."""
    return "ds-" + hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed write (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/{SUCCESS_MARKER}")
    except AnalysisException:
        return False
    return True


def write_fact_table(facts: DataFrame, path: str) -> None:
    """Writes a fact table partitioned by day, sorted by bucket within each file.

    Rows should already be spread by day, as :func:`spread_by_day` does: the
    number of files then follows the size of the day. Sorted buckets let a scan
    skip the row groups of other buckets.
    """
    (
        facts.sortWithinPartitions("day", "bucket_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(path)
    )


def spread_by_day(rows: DataFrame) -> DataFrame:
    """Brings the rows of a day together; adaptive execution splits days that are large."""
    return rows.sparkSession.sql("SELECT /*+ REBALANCE(day) */ * FROM {rows}", rows=rows)


def _files(spark: SparkSession, path: str) -> set[str]:
    try:
        return set(spark.read.schema("day date").parquet(path).inputFiles())
    except AnalysisException:
        return set()


def replace_fact_days(facts: DataFrame, path: str, days: list[dt.date]) -> None:
    """Replaces the ``days`` of the table at ``path`` by the rows ``facts``; other days are kept.

    Days with rows are replaced by dynamic partition overwrite: new partitions
    are staged and moved in at job commit, so a stopped rebuild leaves the
    previous days in place. Days without rows get an empty partition. A rerun
    gives the same table. The days that got new files are those with rows, so ``facts``
    is computed only once.
    """
    spark = facts.sparkSession
    before = _files(spark, path)
    (
        facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    )
    written = _files(spark, path) - before
    empty = spark.createDataFrame([], facts.drop("day").schema)
    for day in days:
        if not any(f"/day={day}/" in file for file in written):
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={day}")


def publish(spark: SparkSession, root: str, version: str, path: str) -> None:
    """Makes the completed table at ``path`` the current one of ``version``."""
    row = spark.createDataFrame([(version, path, time.time_ns())], PUBLISHED)
    row.coalesce(1).write.mode("append").parquet(f"{root}/published")


def published_path(spark: SparkSession, root: str, version: str) -> str | None:
    """Folder of the table last published for ``version``, if any."""
    try:
        tables = spark.read.schema(PUBLISHED).parquet(f"{root}/published")
    except AnalysisException:
        return None
    row = tables.where(F.col("version") == version).agg(F.max_by("path", "published_at").alias("path")).first()
    return row["path"]


def read_fact_table(
    spark: SparkSession,
    path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    levels: Iterable[str] = LEVEL_NAMES,
) -> DataFrame:
    """Reads a completed fact table with its placement levels; a day range prunes partitions at the scan."""
    if not is_complete(spark, path):
        raise IncompleteTableError(f"no completed fact table at {path}")
    fields = [field for field in schemas.STORED_FACTS.fields if field.name not in LEVEL_NAMES]
    schema = T.StructType([*fields, *(T.StructField(name, T.BooleanType()) for name in levels)])
    df = spark.read.schema(schema).parquet(path)
    if start is not None and end is not None:
        df = df.where(F.col("day").between(F.lit(start), F.lit(end)))
    known = [name for name in schemas.STORED_FACTS.fieldNames() if name in schema.fieldNames()]
    return df.select(*known, *(name for name in levels if name not in known))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replaces a stored Parquet table whole."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads a completed stored table."""
    if not is_complete(spark, path):
        raise IncompleteTableError(f"no completed table at {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def quarantine(spark: SparkSession, rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Stores rows set aside for review and returns them as stored."""
    columns = rows.columns
    schema = rows.schema
    write_table(rows, path, partition_by)
    return read_table(spark, path, schema).select(*columns)
