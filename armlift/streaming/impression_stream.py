"""Follows every cart impression live, from its first event until its order window closes.

The cart and order logs are read as streams in the order in which their rows land. The
rows of an open impression are kept in Spark's state store, so replayed copies count
once and a late event or order corrects the impression's numbers. Impressions are dealt
into groups by a hash of their id; a group is called once per batch, reads and writes
its open impressions in one piece, and has a timer for each day on which some of
them can be forgotten. State therefore holds the traffic of some weeks, however long the
stream runs.

A row that lands ``accept_days`` or more after its day no longer counts and is set aside.
An impression is forgotten when no row of its order window can land in time any more. If
the same impression is seen again later, that is a new episode: its events are added when
the results are read, while the order window stays that of the first episode.
"""

from __future__ import annotations

import datetime as dt
import json
import zlib
from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from armlift import schemas
from armlift.config import BuildSpec
from armlift.operators import cleaning
from armlift.session import state_session

#: A row counts if it lands before the start of its day plus this many days.
ACCEPT_DAYS = 10
#: Groups that impressions are dealt into: some for each task of a large cluster, and never changed for a checkpoint.
GROUPS = 64
#: How far rows may land out of order between files.
DISORDER = "1 day"
_DAY_MS = 86_400_000

EPISODES = (
    "show_uid string, opened long, version int, first_day date, cart_events long, order_lines long, "
    "billed_lines long, billed_revenue decimal(31,2)"
)


class ImpressionRows(StatefulProcessor):
    """Keeps the counting rows of open impressions and reports every change of their numbers.

    The state of an impression is the day on which it is forgotten and its rows: carts by
    event_id, order lines by order_id and line_no, days as numbers since 1970.
    """

    def __init__(self, order_lag_days: int, accept_days: int):
        self.order_lag_days, self.accept_days = order_lag_days, accept_days

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getMapState("open", "show_uid string", "until int, rows string")

    def close(self) -> None:
        pass

    def until(self, found: dict) -> int:
        """First day on which no counting row can change the impression any more."""
        if not found["carts"]:
            return max(line[0] for line in found["lines"].values()) + self.accept_days
        days = found["carts"].values()
        return max(min(days) + self.order_lag_days, max(days)) + self.accept_days

    def totals(self, found: dict) -> tuple:
        first = min(found["carts"].values())
        lines = [line for line in found["lines"].values() if first <= line[0] <= first + self.order_lag_days]
        revenue = sum((Decimal(line[2]) for line in lines if line[2] is not None), Decimal(0))
        return first, len(found["carts"]), len(lines), sum(line[1] for line in lines), revenue

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        touched: dict[str, list] = {}
        for row in rows:
            touched.setdefault(row.show_uid, []).append(row)
        timers = set()
        for uid, new in touched.items():
            stored = self.open.getValue((uid,))
            found = json.loads(stored[1]) if stored else {"carts": {}, "lines": {}, "version": 0, "opened": None}
            before = self.totals(found) if found["carts"] else None
            for row in new:
                if row.line_no is None:
                    found["carts"][str(row.id)] = row.day_no
                else:
                    revenue = None if row.revenue is None else str(row.revenue)
                    found["lines"][f"{row.id}:{row.line_no}"] = [row.day_no, row.billed, revenue]
            if found["opened"] is None:
                found["opened"] = min(row.landed for row in new)
            after = self.totals(found) if found["carts"] else None
            changed = after != before
            found["version"] += changed
            until = self.until(found)
            self.open.updateValue((uid,), (until, json.dumps(found)))
            timers.add(until)
            if changed:
                first, *numbers = after
                day = dt.date(1970, 1, 1) + dt.timedelta(first)
                yield Row(
                    show_uid=uid,
                    opened=found["opened"],
                    version=found["version"],
                    first_day=day,
                    **dict(zip(("cart_events", "order_lines", "billed_lines", "billed_revenue"), numbers)),
                )
        for day in timers:
            self.handle.registerTimer(day * _DAY_MS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        today = expiredTimerInfo.getExpiryTimeInMs() // _DAY_MS
        gone = [uid for uid, value in self.open.iterator() if value[0] <= today]
        for uid in gone:
            self.open.removeKey(uid)
        return iter(())


class GroupState:
    """The open impressions of one group, held in memory while the group is called.

    Offers :class:`ImpressionRows` the map and the timers it asks for. One by one, every impression
    would cost a call to the state store for reading and one for writing.
    """

    def __init__(self, packed: bytes | None):
        self.rows = json.loads(zlib.decompress(packed)) if packed else {}
        self.timers: set[int] = set()

    def packed(self) -> bytes:
        return zlib.compress(json.dumps(self.rows).encode(), 1)

    def getMapState(self, *_) -> GroupState:
        return self

    def getValue(self, key: tuple) -> tuple | None:
        return self.rows.get(key[0])

    def updateValue(self, key: tuple, value: tuple) -> None:
        self.rows[key[0]] = value

    def removeKey(self, key: tuple) -> None:
        del self.rows[key[0]]

    def iterator(self) -> Iterator[tuple]:
        return (((uid,), value) for uid, value in self.rows.items())

    def registerTimer(self, at: int) -> None:
        self.timers.add(at)


class ImpressionGroups(StatefulProcessor):
    """Calls :class:`ImpressionRows` for a group, with its state read and written in one piece."""

    def __init__(self, impressions: ImpressionRows):
        self.impressions = impressions

    def init(self, handle) -> None:
        self.handle = handle
        self.stored = handle.getValueState("group", "packed binary")

    def close(self) -> None:
        pass

    def _call(self, method: str, *args) -> Iterator[Row]:
        value = self.stored.get()
        state = GroupState(value[0] if value else None)
        self.impressions.init(state)
        yield from getattr(self.impressions, method)(*args)
        if state.rows:
            self.stored.update((state.packed(),))
        else:
            self.stored.clear()
        for at in state.timers:
            self.handle.registerTimer(at)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        return self._call("handleInputRows", key, rows, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self._call("handleExpiredTimer", key, timerValues, expiredTimerInfo)


def in_time(day: str, accept_days: int = ACCEPT_DAYS) -> Column:
    """Whether a row landed before the start (UTC) of its day plus ``accept_days`` days."""
    closes = (F.unix_date(day) + accept_days).cast("long") * _DAY_MS * 1000
    return F.coalesce(F.unix_micros("arrived_at") < closes, F.lit(False))


def counting_rows(
    carts: DataFrame, orders: DataFrame, spec: BuildSpec, accept_days: int = ACCEPT_DAYS, late: bool = False
) -> DataFrame:
    """The rows of both logs that pass their checks, in one form, or only those that came too late."""
    wanted = ~in_time("day", accept_days) if late else in_time("day", accept_days)
    carts = cleaning.passes_checks(carts, spec).where(wanted)
    lines = cleaning.valid_order_lines(orders.withColumn("day", F.col("creation_day")), spec, ("day", "arrived_at"))
    none = F.lit(None)
    return carts.select(
        "show_uid",
        F.col("event_id").alias("id"),
        none.cast("int").alias("line_no"),
        F.unix_date("day").alias("day_no"),
        none.cast("int").alias("billed"),
        none.cast("decimal(21,2)").alias("revenue"),
        F.unix_micros("arrived_at").alias("landed"),
        "arrived_at",
    ).unionByName(
        lines.where(wanted).select(
            "show_uid",
            F.col("order_id").alias("id"),
            "line_no",
            F.unix_date("day").alias("day_no"),
            F.col("order_is_billed").alias("billed"),
            F.col("revenue_is_billed_rub").alias("revenue"),
            F.unix_micros("arrived_at").alias("landed"),
            "arrived_at",
        )
    )


def _write_batch(path: str):
    """Stores a batch under its number, so that a batch repeated after a stop replaces itself."""

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def start_impression_stream(
    spark: SparkSession,
    landing: dict[str, str],
    results: str,
    checkpoint: str,
    spec: BuildSpec,
    accept_days: int = ACCEPT_DAYS,
    groups: int = GROUPS,
    partitions: int | None = None,
    disorder: str = DISORDER,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> list[StreamingQuery]:
    """Starts the stream of impressions, and one that sets late rows aside.

    ``landing`` names the folders where files of ``cart_log`` and ``order_log`` land, in
    order of arrival up to ``disorder``. ``results`` receives changed impressions and late
    rows, ``checkpoint`` keeps progress and state; a restart goes on where it stopped.
    State is kept in ``partitions`` parts, by default as many as shuffles have.
    """
    spark = state_session(spark, min(groups, partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def read(name: str) -> DataFrame:
        rows = spark.readStream.schema(schemas.INPUT_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
        return rows.parquet(landing[name])

    # each log has a watermark of its own: the slower one decides when an impression may go
    logs = [read(name).withWatermark("arrived_at", disorder) for name in ("cart_log", "order_log")]
    rows = counting_rows(*logs, spec, accept_days).withColumn("group", F.pmod(F.xxhash64("show_uid"), F.lit(groups)))
    changes = rows.groupBy("group").transformWithState(
        ImpressionGroups(ImpressionRows(spec.order_lag_days, accept_days)), EPISODES, "Update", "EventTime"
    )
    late = counting_rows(read("cart_log"), read("order_log"), spec, accept_days, late=True)
    started = []
    for name, frame in (("impressions", changes), ("late", late)):
        writer = frame.writeStream.foreachBatch(_write_batch(f"{results}/{name}"))
        writer = writer.outputMode("update").option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        started.append(writer.start())
    return started


def read_impressions(spark: SparkSession, results: str) -> DataFrame:
    """The present numbers of every impression."""
    changes = spark.read.schema(EPISODES).option("recursiveFileLookup", "true").parquet(f"{results}/impressions")
    latest = changes.groupBy("show_uid", "opened").agg(F.max_by(F.struct("*"), "version").alias("last"))
    first = F.min_by("last", "opened")
    found = latest.groupBy("show_uid").agg(first.alias("first"), F.sum("last.cart_events").alias("cart_events"))
    return found.select(
        "show_uid", "first.first_day", "cart_events", "first.order_lines", "first.billed_lines", "first.billed_revenue"
    )


def read_late_rows(spark: SparkSession, results: str) -> DataFrame:
    """Rows that pass all checks but landed too late to count."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{results}/late")
