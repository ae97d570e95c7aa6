"""Exact search for passages that repeat across a corpus, without listing pairs.

A *window* is a fixed number of consecutive symbols (words or bytes) of one
text. Every window is assigned to its anchor, the short piece inside it whose
hash is smallest; equal windows have equal anchors. Consecutive windows with
the same anchor form one *path*, so a corpus is stored as some thirty times
fewer paths than windows:

* a path that equals the first path of its anchor repeats as a whole;
* where an anchor stands in different surroundings, the windows of each
  distinct path are compared one by one.

A path that repeats inside one batch of texts is settled there and not sent
on. A passage that a third of all texts share thus costs one row for each
batch in the shuffle. Coordinates are byte offsets into the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlift.llm import blocks

#: Bits of an anchor's sort key that hold its position in the block.
_POSITION_BITS = np.uint64(28)

Symbols = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def byte_units(data: np.ndarray, bounds: np.ndarray) -> Symbols:
    """Bytes as symbols: (values, byte starts, byte ends, row bounds in symbols)."""
    places = np.arange(len(data))
    return blocks.byte_symbols(data), places, places + 1, bounds


def word_units(data: np.ndarray, bounds: np.ndarray) -> Symbols:
    """Words as symbols: (values, byte starts, byte ends, row bounds in symbols)."""
    starts, ends, rows = blocks.words(data, bounds)
    return blocks.word_hashes(data, starts, ends), starts, ends, rows


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_paths(values: np.ndarray, rows: np.ndarray, window: int, anchor: int):
    """Paths of a block: (row, first symbol, end symbol, anchor hash, content hash)."""
    none = np.zeros(0, np.int64)
    if len(values) < window:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = blocks.prefix_hashes(values)
    starts = np.arange(len(values) - anchor + 1)
    hashes = blocks.span_hashes(sums, starts, starts + anchor)
    low = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    best = sliding_minimum((hashes & ~low) | starts.astype(np.uint64), window - anchor + 1)
    at = (best & low).astype(np.int64)
    sizes = np.diff(rows)
    owner = np.repeat(np.arange(len(sizes)), sizes)[: len(at)]
    inside = np.arange(len(at)) + window <= rows[owner + 1]
    change = np.ones(len(at) + 1, bool)
    change[1:-1] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
    blocked = np.concatenate(([True], ~inside, [True]))
    first = np.flatnonzero(inside & (change[:-1] | blocked[:-2]))
    end = np.flatnonzero(inside & (change[1:] | blocked[2:])) + window
    return owner[first], first, end, hashes[at[first]], blocks.span_hashes(sums, first, end)


def _paths(units: Callable, window: int, anchor: int, within: bool) -> Callable:
    """Paths of every text. Those that an earlier text of the same batch holds get it as their source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2]
            for row, _, data, bounds in blocks.text_blocks(batch.column(1)):
                values, starts, ends, rows = units(data, bounds)
                owner, first, end, key, content = window_paths(values, rows, window, anchor)
                begin = starts[first] - bounds[owner]
                found.append([owner + row, begin, ends[end - 1] - bounds[owner] - begin, key, content])
            owner, begin, size, key, content = map(np.concatenate, zip(*found))
            place = pc.rank(batch.column(0), "ascending", tiebreaker="dense").to_numpy()[owner]
            order = np.lexsort((begin, place, key ^ content))
            same = (key[order][1:] == key[order][:-1]) & (content[order][1:] == content[order][:-1])
            head = np.empty_like(order)
            head[order] = order[np.maximum.accumulate(np.where(np.append([True], ~same)[: len(order)], np.arange(len(order)), 0))]
            known = head != np.arange(len(head)) if within else place[head] < place
            ids = batch.column(0)
            yield pa.record_batch(
                [
                    ids.take(pa.array(owner)),
                    pa.array(begin),
                    pa.array(size),
                    blocks.as_long(key),
                    blocks.as_long(content),
                    ids.take(pa.array(owner[head], mask=~known)),
                    pa.array(begin[head], mask=~known),
                ],
                ["doc", "start", "size", "anchor", "content", "source", "source_start"],
            )

    return run


def _windows(units: Callable, window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in blocks.text_blocks(batch.column(4)):
                values, starts, ends, rows = units(data, bounds)
                owner, place = blocks.spread(np.maximum(np.diff(rows) - window + 1, 0))
                first = rows[owner] + place
                sums = blocks.prefix_hashes(values)
                begin = starts[first] - bounds[owner]
                part = batch.slice(row, end - row).take(pa.array(owner))
                yield pa.record_batch(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array(begin),
                        pa.array(ends[first + window - 1] - bounds[owner] - begin),
                        part.column(2),
                        pa.array(part.column(3).to_numpy() + begin),
                        blocks.as_long(blocks.span_hashes(sums, first, first + window)),
                    ],
                    ["anchor", "content", "start", "size", "source", "source_start", "hash"],
                )

    return run


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Joins overlapping spans that continue each other in the same source.

    A repeated stretch without branches is then one row, however many windows
    it holds.
    """
    line = Window.partitionBy(*keys, "source", F.col("start") - F.col("source_start")).orderBy("start")
    reach = F.max(F.col("start") + F.col("size")).over(line.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(F.col("start") > reach, 1).otherwise(0)).over(line.rowsBetween(Window.unboundedPreceding, 0))
    return (
        spans.repartition(*keys)
        .withColumn("shift", F.col("start") - F.col("source_start"))
        .withColumn("stretch", stretch)
        .groupBy(*keys, "source", "shift", "stretch")
        .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("until"))
        .select(
            *keys,
            "start",
            (F.col("until") - F.col("start")).alias("size"),
            "source",
            (F.col("start") - F.col("shift")).alias("source_start"),
        )
    )


def match_by_hash(paths: DataFrame, units: Callable, window: int) -> DataFrame:
    """The earliest place of every window of some distinct paths.

    ``paths`` has anchor, content, source, source_start (where the path stands
    first) and body (its bytes). Returns anchor, content and the spans of the
    path with their sources.
    """
    kinds = dict(paths.dtypes)
    rows = paths.select("anchor", "content", "source", "source_start", "body").mapInArrow(
        _windows(units, window),
        "anchor long not null, content long not null, start long not null, size long not null, "
        f"source {kinds['source']} not null, source_start long not null, hash long not null",
    )
    first = (
        rows.groupBy("anchor", "hash")
        .agg(F.min(F.struct("source", "source_start")).alias("first"))
        .select(F.col("anchor").alias("key"), F.col("hash").alias("same"), "first")
    )
    equal = (F.col("anchor") == F.col("key")) & (F.col("hash") == F.col("same"))
    found = rows.drop("source", "source_start").join(first, equal)
    return merge_spans(found.select("anchor", "content", "start", "size", "first.*"), "anchor", "content")


def repeated_spans(
    texts: DataFrame,
    units: Callable,
    window: int,
    anchor: int,
    within: bool,
    match: Callable[[DataFrame, Callable, int], DataFrame] = match_by_hash,
) -> DataFrame:
    """Every span of a text whose windows all start earlier in the corpus.

    ``texts`` has ``doc`` (unique) and ``body`` (binary). "Earlier" is a smaller
    doc and, if ``within``, also the same doc and a smaller offset. ``match``
    compares the windows of paths whose anchors stand in different
    surroundings. Returns doc, start, size, source, source_start in bytes.
    """
    kind = dict(texts.dtypes)["doc"]
    rows = texts.mapInArrow(
        _paths(units, window, anchor, within),
        f"doc {kind} not null, start long not null, size long not null, anchor long not null, "
        f"content long not null, source {kind}, source_start long",
    )
    columns = ["doc", "start", "size", "source", "source_start"]
    nearby = rows.where("source IS NOT NULL").select(columns)
    # Each batch sends a path once, so even the most common anchor has few rows here.
    # Spark builds the struct before the window's own shuffle, but after this one.
    first = F.min(F.struct("doc", "start", "size", "content")).over(Window.partitionBy("anchor"))
    paths = rows.where("source IS NULL").drop("source", "source_start").repartition("anchor").withColumn("first", first)
    whole = paths.where("content = first.content").select(
        "doc", "start", "size", F.col("first.doc").alias("source"), F.col("first.start").alias("source_start")
    )
    mixed = paths.where("content <> first.content")
    distinct = (
        mixed.select("anchor", F.explode(F.array(F.struct("doc", "start", "size", "content"), "first")).alias("path"))
        .groupBy("anchor", F.col("path.content").alias("content"))
        .agg(F.min("path").alias("path"))
    )
    bodies = texts.join(distinct, F.col("doc") == F.col("path.doc")).select(
        "anchor",
        "content",
        F.col("doc").alias("source"),
        F.col("path.start").alias("source_start"),
        F.expr("substring(body, int(path.start) + 1, int(path.size))").alias("body"),
    )
    parts = match(bodies, units, window).withColumnRenamed("start", "inner").withColumnRenamed("size", "length")
    # This condition always holds. It makes this branch read the same columns as the
    # others, so that Spark shuffles the paths only once.
    partial = mixed.join(parts, ["anchor", "content"]).where("inner + length <= size").select(
        "doc", (F.col("start") + F.col("inner")).alias("start"), F.col("length").alias("size"), "source", "source_start"
    )
    earlier = "source < doc OR (source = doc AND source_start < start)" if within else "source < doc"
    return nearby.unionByName(whole.unionByName(partial).where(earlier))


def verified_spans(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds the digest of each span's text at its source coordinates."""
    places = spans.select("source", "source_start", "size").distinct()
    digests = texts.join(places, F.col("doc") == F.col("source")).select(
        F.col("source").alias("from"),
        F.col("source_start").alias("at"),
        F.col("size").alias("length"),
        F.unhex(F.md5(F.expr("substring(body, int(source_start) + 1, int(size))"))).alias("digest"),
    )
    same = (F.col("source") == F.col("from")) & (F.col("source_start") == F.col("at")) & (F.col("size") == F.col("length"))
    return spans.join(digests, same)


def removed_runs(body: bytes, spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs [start, end) of a text that verified spans cover."""
    runs: list[tuple[int, int]] = []
    for start, size, digest in sorted((s["start"], s["size"], s["digest"]) for s in spans or []):
        if hashlib.md5(body[start : start + size]).digest() != digest:
            continue
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], start + size))
        else:
            runs.append((start, start + size))
    return runs


def _cut(report: Callable[[bytes, list[tuple[int, int]]], tuple], schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, _, _ in blocks.text_blocks(batch.column(1)):
                part = batch.slice(row, end - row)
                bodies, spans = part.column(1).to_pylist(), part.column(2).to_pylist()
                found = [report(body or b"", removed_runs(body or b"", s)) for body, s in zip(bodies, spans)]
                columns = [pa.array(values, kind.type) for values, kind in zip(zip(*found), schema)]
                yield pa.record_batch([part.column(0), *columns], ["doc", *schema.names])

    return run


def without_repeats(
    texts: DataFrame, spans: DataFrame, report: Callable[[bytes, list[tuple[int, int]]], tuple], schema: pa.Schema
) -> DataFrame:
    """Compares every span with the text of its source and reports each text without its repeats.

    ``report`` gets a text and the runs to remove and returns the values of
    ``schema``. Texts with a null id have no place in the order of texts: they
    come back whole.
    """
    known = texts.where("doc is not null")
    checked = (
        verified_spans(merge_spans(spans, "doc"), known)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "size", "digest")).alias("spans"))
    )
    rows = known.join(checked, "doc", "left").unionByName(texts.where("doc is null"), allowMissingColumns=True)
    kinds = {"int64": "long", "binary": "binary"}
    columns = ", ".join(f"{field.name} {kinds[str(field.type)]}" for field in schema)
    return rows.select("doc", "body", "spans").mapInArrow(
        _cut(report, schema), f"doc {dict(texts.dtypes)['doc']}, {columns}"
    )
