"""Day-level incremental maintenance shared by the streaming jobs.

Every micro-batch of a streaming job goes through the same three steps:

1. Its input rows that pass the stateless checks are appended to a state
   log, one ``batch_id=<n>`` partition per batch. A replayed batch (after a
   stop between the sink write and the streaming commit) rewrites its own
   partition with the same rows, so nothing is lost or doubled.
2. The days whose result can have changed are found: the days of every
   logged row whose offer and page block the batch touched (old and new
   survivors of the reduction alike), plus the days of cart rows whose
   impression received order lines. This list is bounded by the days of the
   build, not by the data.
3. Those days are recomputed with the batch operators from the logged rows,
   which cross the network once, and replace
   their partitions of the output table; a day left without rows is replaced
   by an empty partition, so a superseded row never remains.

The result after any number of batches, stops and restarts is therefore the
batch result over the rows seen so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlift.functions.columns import checked_broadcast
from armlift.operators.cleaning import DEDUP_KEYS

BATCH_COLUMN = "batch_id"
# The keys a micro-batch touches are broadcast to the logged history up to this many rows, so the
# history is scanned and filtered where it lies instead of being shuffled on every batch.
BATCH_KEYS_BROADCAST_MAX_ROWS = 2_000_000


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Writes ``rows`` as the ``batch_id`` partition of the log at ``path``, replacing a replay."""
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def logged_rows(
    spark: SparkSession, path: str, schema: T.StructType, upto_batch: int, only_last: bool = False
) -> DataFrame:
    """Logged rows of batches up to ``upto_batch`` (or of that batch alone); the filter prunes partitions."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    batch = F.col(BATCH_COLUMN)
    keep = batch == F.lit(upto_batch) if only_last else batch <= F.lit(upto_batch)
    try:
        stored = spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return stored.where(keep).drop(BATCH_COLUMN)


def null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column:
    """Equality of ``keys`` as a join condition, NULL equal to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def days_of_touched_keys(logged: DataFrame, batch_rows: DataFrame, keys=DEDUP_KEYS) -> DataFrame:
    """Days of logged rows sharing an offer and page block with the batch (NULL equal to NULL)."""
    touched = checked_broadcast(batch_rows.select(*keys).distinct(), BATCH_KEYS_BROADCAST_MAX_ROWS)
    return logged.join(touched, null_safe_on(logged, touched, keys), "left_semi").select("day").distinct()


def days_of_ordered_carts(logged_carts: DataFrame, batch_orders: DataFrame) -> DataFrame:
    """Days of logged cart rows whose impression appears in the batch's order lines."""
    uids = batch_orders.select("show_uid").where(F.col("show_uid").isNotNull()).distinct()
    uids = checked_broadcast(uids, BATCH_KEYS_BROADCAST_MAX_ROWS)
    return logged_carts.join(uids, "show_uid", "left_semi").select("day").distinct()


def collect_days(days: DataFrame) -> list[dt.date]:
    """The affected days, bounded by the days of the build."""
    return sorted(r["day"] for r in days.distinct().collect())


def read_day_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a table that is replaced day by day, with its columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
