"""The fact build fed by the cart, click and order logs arriving as file streams.

One Structured Streaming query reads the three logs (each a folder that new
Parquet files land in, in arrival order) and hands every micro-batch to
:func:`process_fact_batch`. Progress lives in the query's checkpoint; the
state log and the fact table live on shared storage. Late events, order
lines arriving before or after their cart event, and events displaced by a
smaller ``event_id`` of the same offer and block all end up as the batch
fact build over the rows seen so far (see :mod:`armlift.streaming.incremental`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from armlift import schemas
from armlift.config import BuildSpec
from armlift.operators import attribution, cleaning, facts
from armlift.session import expanding_session
from armlift.sources import storage
from armlift.streaming import incremental

LOG_COLUMN = "_log"
LOG_SCHEMAS = {"cart_log": schemas.CART_LOG, "click_log": schemas.CLICK_LOG, "order_log": schemas.ORDER_LOG}


def attributable_order_rows(orders: DataFrame, spec: BuildSpec) -> DataFrame:
    """Order rows that pass the stateless checks of the valid order lines, raw columns kept."""
    return cleaning.nonblank_filter(
        cleaning.fake_order_filter(cleaning.order_window_filter(orders, spec)), "show_uid"
    )


def read_log_streams(spark: SparkSession, landing: dict[str, str], max_files_per_trigger: int) -> DataFrame:
    """The landing folders of the logs as one stream, each row tagged with its log."""
    streams = [
        spark.readStream.schema(LOG_SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing[name])
        .withColumn(LOG_COLUMN, F.lit(name))
        for name in LOG_SCHEMAS
    ]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def _log_rows(batch: DataFrame, name: str) -> DataFrame:
    return batch.where(F.col(LOG_COLUMN) == name).select(*LOG_SCHEMAS[name].fieldNames())


def state_path(state_root: str, name: str) -> str:
    return f"{state_root.rstrip('/')}/{name}"


def process_fact_batch(
    batch: DataFrame,
    batch_id: int,
    rates: DataFrame,
    state_root: str,
    facts_path: str,
    spec: BuildSpec,
) -> None:
    """Logs one micro-batch and replaces the fact days it can have changed."""
    spark = batch.sparkSession
    passing = {
        "cart_log": cleaning.passes_checks(_log_rows(batch, "cart_log"), spec),
        "click_log": cleaning.passes_checks(_log_rows(batch, "click_log"), spec),
        "order_log": attributable_order_rows(_log_rows(batch, "order_log"), spec),
    }
    for name, rows in passing.items():
        incremental.append_batch(rows, state_path(state_root, name), batch_id)
    logged = {
        name: incremental.logged_rows(spark, state_path(state_root, name), LOG_SCHEMAS[name], batch_id)
        for name in LOG_SCHEMAS
    }
    batch_logged = {
        name: incremental.logged_rows(
            spark, state_path(state_root, name), LOG_SCHEMAS[name], batch_id, only_last=True
        )
        for name in LOG_SCHEMAS
    }
    touched = (
        incremental.days_of_touched_keys(logged["cart_log"], batch_logged["cart_log"])
        .unionByName(incremental.days_of_touched_keys(logged["click_log"], batch_logged["click_log"]))
        .unionByName(incremental.days_of_ordered_carts(logged["cart_log"], batch_logged["order_log"]))
    )
    days = incremental.collect_days(touched)
    if not days:
        return
    in_days = F.col("day").isin(days)
    carts = cleaning.clean_cart_events(logged["cart_log"], spec).where(in_days)
    clicks = cleaning.clean_click_events(logged["click_log"], spec).where(in_days)
    orders = cleaning.valid_order_lines(logged["order_log"], spec)
    cpa = attribution.attribute_orders(carts, orders, spec)
    cpc = attribution.lookup_conversion(clicks, rates, spec)
    rows = storage.spread_by_day(facts.union_channels(cpa, cpc))
    storage.replace_fact_days(facts.expand_facts(rows, spec.levels), facts_path, days)


def start_fact_stream(
    spark: SparkSession,
    landing: dict[str, str],
    rates: DataFrame,
    state_root: str,
    facts_path: str,
    checkpoint: str,
    spec: BuildSpec,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Starts the streaming fact build; ``checkpoint`` keeps its progress across restarts.

    ``available_now`` processes everything that has landed, in batches of at
    most ``max_files_per_trigger`` files per log, and stops; otherwise the
    query runs every ``processing_time``.
    """
    writer = (
        read_log_streams(expanding_session(spark), landing, max_files_per_trigger)
        .writeStream.foreachBatch(
            lambda df, batch_id: process_fact_batch(df, batch_id, rates, state_root, facts_path, spec)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_facts(spark: SparkSession, facts_path: str) -> DataFrame:
    """The fact table maintained by the stream."""
    return incremental.read_day_table(spark, facts_path, schemas.FACTS)
