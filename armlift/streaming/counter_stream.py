"""Running counts of clean pay-per-click memberships per bucket and day, from the click log stream.

The click log lands as Parquet files in arrival order. The stream keeps, in
Spark's state store, the current survivor of every offer and page block (the
row with the smallest ``event_id`` among rows that pass the cleaning
checks). A micro-batch hands on only the survivors it changed; rows that lose,
replayed copies included, change nothing.

A ``foreachBatch`` sink logs the changed survivors, counts their memberships, and takes
off those of the survivors they displaced. The log of earlier batches is read
only when a batch displaces some. The sums are added to the previous snapshot of
the counters and stored as the snapshot of that batch id. The state store, the log
and the snapshots are all versioned by batch id, so a batch
replayed after a stop recomputes the same deltas from the same state and
rewrites the same snapshot: nothing is lost or doubled.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from armlift import schemas
from armlift.config import BuildSpec
from armlift.functions.columns import checked_broadcast, digits_to_int, split_fields
from armlift.operators import cleaning, facts
from armlift.streaming import incremental

COUNTERS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("test_bucket_id", T.IntegerType()),
        T.StructField("tokens", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
)
SURVIVORS = T.StructType(
    [
        T.StructField("ware_md5", T.StringType()),
        T.StructField("block_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("test_buckets", T.StringType()),
        T.StructField("displaces", T.BooleanType()),
    ]
)
BATCH_COLUMN = "batch_id"
_DIGITS = re.compile(r"[0-9]+")
_INT_MAX = 2**31 - 1


def bucket_counters(clean_clicks: DataFrame) -> DataFrame:
    """Tokens and distinct events per day and digits-only bucket (leading zeros merge)."""
    tokens = facts.membership_tokens(clean_clicks.select("event_id", "day", "test_buckets"))
    numeric = tokens.withColumn("test_bucket_id", digits_to_int("test_bucket_id")).where(
        F.col("test_bucket_id").isNotNull()
    )
    return numeric.groupBy("day", "test_bucket_id").agg(
        F.count(F.lit(1)).alias("tokens"), F.count_distinct("event_id").alias("events")
    )


def survivor_counts(day, test_buckets: str, sign: int) -> list[tuple]:
    """(day, bucket, tokens, events) of one event's membership list, times ``sign``.

    Tokens are the ';'-separated pieces, empty ones included; the bucket is
    the text before the first ',' when it is digits only and fits an int.
    This is the rule for a single event in plain Python; :func:`survivor_totals`
    applies it to whole tables.
    """
    per_bucket: dict[int, int] = {}
    for token in test_buckets.split(";"):
        text = token.split(",", 1)[0]
        if _DIGITS.fullmatch(text) and int(text) <= _INT_MAX:
            bucket = int(text)
            per_bucket[bucket] = per_bucket.get(bucket, 0) + 1
    return [(day, bucket, sign * n, sign) for bucket, n in per_bucket.items()]


def survivor_totals(survivors: DataFrame, sign: int) -> DataFrame:
    """:func:`survivor_counts` of every row, summed per day and bucket."""
    bucket = lambda token: digits_to_int(F.get(split_fields(token, ","), 0))
    listed = survivors.select("day", F.transform(split_fields("test_buckets", ";"), bucket).alias("buckets"))
    tokens = listed.select("*", F.posexplode("buckets").alias("pos", "test_bucket_id"))
    first = F.array_position("buckets", F.col("test_bucket_id")) == F.col("pos") + 1
    return (
        tokens.where(F.col("test_bucket_id").isNotNull())
        .groupBy("day", "test_bucket_id")
        .agg((F.count(F.lit(1)) * sign).alias("tokens"), (F.count_if(first) * sign).alias("events"))
    )


def changed_survivors(clicks: DataFrame, spec: BuildSpec) -> DataFrame:
    """The stream of survivors that a batch changed, per offer and page block (NULL keys form their own group).

    Every row carries the time of its batch, which a replay keeps. A survivor is new when
    its time is that of the present batch, and displaces another when the key has rows of other batches.
    """
    now = F.current_timestamp()
    passing = cleaning.passes_checks(clicks, spec).withColumn("seen", now)
    best = passing.groupBy(*cleaning.DEDUP_KEYS).agg(
        F.min(F.struct("event_id", "seen", "day", "test_buckets")).alias("best"),
        (F.min("seen") != F.max("seen")).alias("displaces"),
    )
    return best.where(F.col("best.seen") == now).select(
        *cleaning.DEDUP_KEYS, "best.day", "best.test_buckets", "displaces"
    )


def displaced_survivors(logged: DataFrame, changed: DataFrame) -> DataFrame:
    """The last logged survivor of every key whose survivor ``changed`` replaces."""
    keys = list(cleaning.DEDUP_KEYS)
    replaced = checked_broadcast(changed.where("displaces").select(*keys), incremental.BATCH_KEYS_BROADCAST_MAX_ROWS)
    found = logged.join(replaced, incremental.null_safe_on(logged, replaced, keys), "left_semi")
    last = found.groupBy(*keys).agg(F.max_by(F.struct("day", "test_buckets"), BATCH_COLUMN).alias("last"))
    return last.select("last.*")


def count_survivors(changed: DataFrame, batch_id: int, counters_path: str) -> None:
    """Logs the survivors changed by one batch and brings the counters up to date."""
    spark, path = changed.sparkSession, f"{counters_path.rstrip('/')}-survivors"
    incremental.append_batch(changed, path, batch_id)
    schema = T.StructType([*SURVIVORS.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    changed = spark.read.schema(schema).parquet(path).where(F.col(BATCH_COLUMN) == batch_id)
    deltas = survivor_totals(changed, 1)
    if not changed.where("displaces").isEmpty():
        earlier = spark.read.schema(schema).parquet(path).where(F.col(BATCH_COLUMN) < batch_id)
        deltas = deltas.unionByName(survivor_totals(displaced_survivors(earlier, changed), -1))
    merge_deltas(deltas, batch_id, counters_path)


def _snapshots(spark: SparkSession, path: str) -> DataFrame:
    full = T.StructType([*COUNTERS.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def _latest(snapshots: DataFrame) -> DataFrame:
    last = snapshots.agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    rows = snapshots.join(last, BATCH_COLUMN, "left_semi").select(*COUNTERS.fieldNames())
    return rows.where(F.col("test_bucket_id").isNotNull())


def merge_deltas(deltas: DataFrame, batch_id: int, counters_path: str) -> None:
    """Adds one batch of deltas to the previous snapshot and stores it as this batch's snapshot.

    Every snapshot has one row without a bucket, so that one whose counts have
    all cancelled out is still the latest.
    """
    spark = deltas.sparkSession
    marker = spark.createDataFrame([(None, None, 0, 0)], COUNTERS)
    previous = _latest(_snapshots(spark, counters_path).where(F.col(BATCH_COLUMN) < F.lit(batch_id)))
    merged = (
        previous.unionByName(deltas.select(*COUNTERS.fieldNames()))
        .groupBy("day", "test_bucket_id")
        .agg(F.sum("tokens").cast("long").alias("tokens"), F.sum("events").cast("long").alias("events"))
        .where((F.col("tokens") != 0) | (F.col("events") != 0))
    )
    (
        merged.unionByName(marker).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(counters_path)
    )


def start_counter_stream(
    spark: SparkSession,
    click_landing: str,
    counters_path: str,
    checkpoint: str,
    spec: BuildSpec,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Starts the counter stream; ``checkpoint`` keeps its progress and survivor state across restarts.

    The survivor state holds one small row per offer and page block; sessions
    from :func:`armlift.session.build_session` keep it in RocksDB.
    """
    clicks = (
        spark.readStream.schema(schemas.CLICK_LOG).option("maxFilesPerTrigger", max_files_per_trigger).parquet(click_landing)
    )
    writer = (
        changed_survivors(clicks, spec)
        .writeStream.foreachBatch(lambda df, batch_id: count_survivors(df, batch_id, counters_path))
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_counters(spark: SparkSession, counters_path: str) -> DataFrame:
    """The latest counters written by the stream."""
    return _latest(_snapshots(spark, counters_path))
