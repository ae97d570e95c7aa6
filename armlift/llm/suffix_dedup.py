"""Removal of byte strings that already start earlier in the corpus, by suffix sorting.

``repeats`` finds where equal surroundings repeat as a whole. What is left are
short stretches of text that share an anchor but differ around it. Their
suffixes are sorted by a merge sort that compares two suffixes through prefix
hashes: a binary search finds how far they agree and the next byte decides, so
a comparison takes a logarithmic number of steps. Hashes can collide, so every
span is compared with the text of its source before it is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.llm import blocks, repeats

WINDOW_BYTES = 100
ANCHOR_BYTES = 32
#: Most different surroundings of one anchor that a single task sorts: some
#: 150,000 suffixes, 100 MB and a few seconds. More are matched by a grouped join
#: on window hashes. Both ways are exact.
SORTED_PATHS = 5000
_REPORT = pa.schema(
    [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
)


class Suffixes:
    """Suffixes of one buffer, compared over at most ``limit`` bytes."""

    def __init__(self, data: np.ndarray, limit: int):
        self.data, self.limit = np.append(data, np.uint8(0)), limit
        self.sums = blocks.prefix_hashes(blocks.byte_symbols(data))
        self.inverse = blocks.powers(len(data))[1]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, ``limit`` at most."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.limit)
        for _ in range(int(self.limit).bit_length()):
            half = (low + high + 1) // 2
            left = (self.sums[a + half] - self.sums[a]) * self.inverse[a]
            same = left == (self.sums[b + half] - self.sums[b]) * self.inverse[b]
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low

    def sort(self, places: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Stable order of ``places`` within each group; ``groups`` must ascend.

        Merge sort: in each pass a suffix finds its rank in the neighbouring
        run by binary search.
        """
        order = np.arange(len(places))
        begin = np.searchsorted(groups, groups)
        end = np.searchsorted(groups, groups, "right")
        run = 1
        while len(places) and run < (end - begin).max():
            at = np.arange(len(places)) - begin
            mine = at // run
            other = np.minimum(begin + (mine ^ 1) * run, end)
            low, high = other.copy(), np.minimum(other + run, end)
            later = mine % 2 == 1
            active = np.flatnonzero(low < high)
            while len(active):
                half = (low[active] + high[active]) // 2
                mate, own = places[order[half]], places[order[active]]
                size = self.common(mate, own)
                ahead = np.where(size < self.limit, self.data[mate + size] < self.data[own + size], later[active])
                low[active] = np.where(ahead, half + 1, low[active])
                high[active] = np.where(ahead, high[active], half)
                active = active[low[active] < high[active]]
            target = begin + (mine // 2) * 2 * run + at % run + low - other
            moved = np.empty_like(order)
            moved[target] = order
            order = moved
            run *= 2
        return order


def _match(window: int, anchor: int) -> Callable:
    """Finds the earliest place of every window, for rows sorted by anchor, source and source_start."""

    def solve(rows: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = blocks.buffers(rows.column(4))
        data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
        keys = rows.column(0).to_numpy().view(np.uint64)
        owner, inner = blocks.spread(np.diff(bounds) - window + 1)
        suffixes = Suffixes(data, window)
        # windows can only be equal if they stand at the same distance from the anchor
        starts = np.arange(max(len(data) - anchor + 1, 0))
        holder = np.searchsorted(bounds, starts, "right") - 1
        hit = np.flatnonzero(blocks.span_hashes(suffixes.sums, starts, starts + anchor) == keys[holder])
        place = hit[np.minimum(np.searchsorted(hit, bounds[:-1]), len(hit) - 1)] - bounds[:-1]
        family = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1])))[owner]
        distance = place[owner] - inner
        by_group = np.lexsort((owner, distance, family))
        group = np.cumsum(np.concatenate(([0], (np.diff(family[by_group]) != 0) | (np.diff(distance[by_group]) != 0))))
        starts = bounds[owner[by_group]] + inner[by_group]
        order = suffixes.sort(starts, group)
        a, b = order[:-1], order[1:]
        near = group[a] == group[b]
        near[near] = suffixes.common(starts[a[near]], starts[b[near]]) == window
        head = np.maximum.accumulate(np.where(np.concatenate(([True], ~near)), np.arange(len(order)), 0))
        first = np.empty(len(order), np.int64)
        first[by_group[order]] = by_group[order[head]]
        # windows that follow each other and their sources make one span
        source, shift = owner[first], inner - inner[first]
        new = np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(source) != 0) | (np.diff(shift) != 0)))
        begin = np.flatnonzero(new)
        until = np.append(begin[1:], len(owner))
        part, origin = rows.take(pa.array(owner[begin])), rows.take(pa.array(source[begin]))
        return pa.record_batch(
            [
                part.column(0),
                part.column(1),
                pa.array(inner[begin]),
                pa.array(until - begin + window - 1),
                origin.column(2),
                pa.array(origin.column(3).to_numpy() + inner[first[begin]]),
            ],
            ["anchor", "content", "start", "size", "source", "source_start"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            if not len(keys):
                continue
            # the last anchor's rows may go on in the next batch
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (kept and kept[-1].column(0)[-1].as_py() != keys[0]):
                ready = pa.Table.from_batches([*kept, batch.slice(0, cut)]).combine_chunks()
                yield from (solve(part) for part in ready.to_batches() if part.num_rows)
                kept = []
            kept.append(batch.slice(cut))
        if kept:
            yield solve(pa.Table.from_batches(kept).combine_chunks().to_batches()[0])

    return run


def match_by_suffix(paths: DataFrame, units: Callable, window: int, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """The earliest place of every window of some distinct paths, by suffix sorting.

    Takes and returns what ``repeats.match_by_hash`` does.
    """
    kinds = dict(paths.dtypes)
    sizes = paths.groupBy("anchor").agg(F.count("*").alias("paths"))
    paths = paths.join(sizes, "anchor")
    columns = ["anchor", "content", "source", "source_start", "body"]
    few = (
        paths.where(F.col("paths") <= SORTED_PATHS)
        .select(columns)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "source", "source_start")
        .mapInArrow(
            _match(window, anchor),
            f"anchor long, content long, start long, size long, source {kinds['source']}, source_start long",
        )
    )
    many = repeats.match_by_hash(paths.where(F.col("paths") > SORTED_PATHS).select(columns), units, window)
    return few.unionByName(many)


def _report(body: bytes, runs: list[tuple[int, int]]) -> tuple[int, int, int, bytes]:
    edges = [0, *(place for run in runs for place in run), len(body)]
    kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])) if runs else body
    return len(body), len(body) - len(kept), len(runs), kept


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_BYTES
) -> DataFrame:
    """Documents without the bytes of any ``window``-byte string that starts earlier in the corpus.

    Texts are compared as UTF-8. "Earlier" is a smaller id, or the same
    document and a smaller offset; strings may overlap themselves. Strings are
    judged on the input, not on what is left of it, and never cross documents.
    Returns the id column, n_bytes, n_removed, n_spans (maximal removed runs)
    and ``kept``, the remaining bytes; a cut may fall inside a character. Only
    the two named columns are read. A null text is empty; texts shorter than
    the window stay whole, as do texts whose id is null. Ids should be unique.
    """
    texts = docs.select(
        F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).cast("binary").alias("body")
    )
    anchor = min(ANCHOR_BYTES, window)
    spans = repeats.repeated_spans(
        texts.where("doc is not null"),
        repeats.byte_units,
        window,
        anchor,
        within=True,
        match=lambda paths, units, size: match_by_suffix(paths, units, size, anchor),
    )
    return repeats.without_repeats(texts, spans, _report, _REPORT).withColumnRenamed("doc", id_col)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the bytes it repeats and a digest of the bytes that stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
