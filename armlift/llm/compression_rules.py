"""Quality rules that reject text by how well it compresses.

Ordinary prose shrinks by a narrow range of factors that widens slowly with its
length. Text far above that range repeats itself; text far below it is encoded
or random data. The range for each length belongs to the rules, like a trained
model, so a text gets the same verdict in any collection. Whole documents and fixed
chunks are measured, so a long document cannot hide a large repetitive part.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.llm import blocks

#: (bytes from which the limits hold, lowest ratio, highest ratio) of prose in languages
#: with Latin letters. Below the first length the compressor's own overhead hides the
#: text, so nothing is judged.
PROSE_LIMITS = (
    (256, 1.1, 1.95), (363, 1.17, 1.98), (512, 1.27, 2.05), (725, 1.38, 2.15), (1024, 1.5, 2.2), (1449, 1.6, 2.25),
    (2048, 1.7, 2.3), (2897, 1.78, 2.35), (4096, 1.85, 2.4), (5793, 1.9, 2.45), (8192, 1.95, 2.55), (11586, 2.0, 2.65),
    (16384, 2.0, 2.8), (23171, 2.0, 2.9), (32768, 2.0, 3.0), (46341, 2.0, 3.2), (65536, 2.0, 3.4), (131072, 2.0, 3.6),
)
#: Different texts of a length class (two to a doubling of the length) that new limits are learned from.
LEARNED_TEXTS = 100
#: Distance of the learned limits from the quartiles, in interquartile ranges.
MARGIN = 3.0
CHUNK_BYTES = 4096
#: Share of chunks that may lie outside their band.
CHUNK_SHARE = 0.25
MIN_WORDS = 20
REPEAT_WINDOW = 8
#: Largest share of words that may stand in a repeated window.
REPEAT_SHARE = 0.3

#: Lowest and highest ratio by length class.
Bands = dict[int, tuple[float, float]]

_COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, base_failed boolean, kept boolean"
)


def length_class(size: int) -> int:
    """Number of the length class of a text of ``size`` bytes."""
    return int(2 * log2(size))


PROSE_BANDS: Bands = {length_class(size): (low, high) for size, low, high in PROSE_LIMITS}


def in_band(body: memoryview | bytes, compressor: zstandard.ZstdCompressor, bands: Bands) -> tuple[bool, float]:
    """Whether a piece of text compresses like prose of its length, and its ratio."""
    ratio = len(body) / len(compressor.compress(body)) if len(body) else 0.0
    if len(body) < PROSE_LIMITS[0][0]:
        return True, ratio
    number = length_class(len(body))
    low, high = bands[number if number in bands else max(known for known in bands if known <= number)]
    return low <= ratio <= high, ratio


def passes_bands(body: memoryview | bytes, compressor: zstandard.ZstdCompressor, bands: Bands) -> tuple[bool, float]:
    """Verdict on a whole text and on its chunks, and the ratio of the whole."""
    good, ratio = in_band(body, compressor, bands)
    if good and len(body) > CHUNK_BYTES:
        pieces = range(0, len(body), CHUNK_BYTES)
        bad = sum(not in_band(body[at : at + CHUNK_BYTES], compressor, bands)[0] for at in pieces)
        good = bad <= CHUNK_SHARE * len(pieces)
    return good, ratio


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive bounds."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks hashes that their owner holds twice or more: all of them, and all but one of each."""
    keys = blocks.mix(hashes ^ (owners.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    every, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    every[order[1:]] = same
    every[order[:-1]] |= same
    return every, later


def text_measures(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words, characters in words, symbols, repeated lines and repeated words of each row."""
    starts, ends, rows = blocks.words(data, bounds)
    depth = np.zeros(len(data) + 1, np.int8)
    depth[starts] += 1
    depth[ends] -= 1
    in_word = np.cumsum(depth[:-1], dtype=np.int8).astype(bool)
    chars = _per_row(in_word & ((data & 0xC0) != 0x80), bounds)
    symbols = _per_row(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)), bounds)

    sums = blocks.prefix_hashes(blocks.byte_symbols(data))
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.union1d(breaks + 1, bounds[:-1])
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(
        np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)],
        bounds[np.searchsorted(bounds, line_starts, "right")],
    )
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    owners = np.searchsorted(bounds, line_starts, "right") - 1
    later = _repeated(blocks.span_hashes(sums, line_starts, line_ends), owners)[1]
    lines = np.bincount(owners[later], minlength=len(bounds) - 1)

    values = blocks.prefix_hashes(blocks.span_hashes(sums, starts, ends))
    owner, place = blocks.spread(np.maximum(np.diff(rows) - REPEAT_WINDOW + 1, 0))
    first = rows[owner] + place
    twice = first[_repeated(blocks.span_hashes(values, first, first + REPEAT_WINDOW), owner)[0]]
    cover = np.bincount(twice, minlength=len(starts) + 1) - np.bincount(
        twice + REPEAT_WINDOW, minlength=len(starts) + 1
    )
    return np.diff(rows), chars, symbols, lines, _per_row(np.cumsum(cover[:-1]) > 0, rows)


def _base_failed(n_words: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * repeats > round(100 * REPEAT_SHARE) * n_words)


def _measure(batches: Iterator[pa.RecordBatch], bands: Bands) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for row, end, data, bounds in blocks.text_blocks(batch.column(1)):
            n_words, chars, symbols, lines, repeats = text_measures(data, bounds)
            failed = _base_failed(n_words, repeats)
            view = memoryview(np.ascontiguousarray(data))
            found = [passes_bands(view[a:b], compressor, bands) for a, b in zip(bounds[:-1], bounds[1:])]
            good, ratios = np.array([f[0] for f in found]), np.array([f[1] for f in found])
            columns = [n_words, chars, symbols, lines, repeats, ratios, failed, good & ~failed]
            yield pa.record_batch(
                [batch.column(0).slice(row, end - row), *map(pa.array, columns)],
                ["id", *(c.split()[0] for c in _COLUMNS.split(", "))],
            )


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length class and ratio of every text that passes the other rules, with its smallest window hash."""
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for _, _, data, bounds in blocks.text_blocks(batch.column(0)):
            n_words, _, _, _, repeats = text_measures(data, bounds)
            starts, ends, rows = blocks.words(data, bounds)
            sums = blocks.prefix_hashes(blocks.word_hashes(data, starts, ends))
            view = memoryview(np.ascontiguousarray(data))
            found = []
            for row in np.flatnonzero(~_base_failed(n_words, repeats) & (np.diff(bounds) >= PROSE_LIMITS[0][0])):
                body = view[bounds[row] : bounds[row + 1]]
                first = np.arange(rows[row], rows[row + 1] - REPEAT_WINDOW + 1)
                sketch = blocks.span_hashes(sums, first, first + REPEAT_WINDOW).min().view(np.int64)
                ratio = round(len(body) / len(compressor.compress(body)), 3)
                found.append((int(sketch), length_class(len(body)), ratio))
            columns = zip(*found) if found else ([],) * 3
            kinds = pa.int64(), pa.int32(), pa.float64()
            yield pa.record_batch(
                [pa.array(values, kind) for values, kind in zip(columns, kinds)], ["sketch", "class", "ratio"]
            )


def learn_bands(docs: DataFrame, text_col: str = "text") -> Bands:
    """Limits for another kind of prose, learned from ``docs`` once and then passed to the rules.

    Length classes with too few texts keep the limits of PROSE_LIMITS. The new ones lie ``MARGIN`` interquartile ranges outside the quartiles, which
    a quarter of unusual texts on either side cannot move far. Copies and most
    near copies of a text share its smallest window hash and count once.
    """
    texts = docs.select(text_col).mapInArrow(_samples, "sketch long, class int, ratio double")
    single = texts.groupBy("sketch").agg(F.min(F.struct("class", "ratio")).alias("text")).select("text.*")
    found = single.groupBy("class").agg(
        F.count("*").alias("n"), F.percentile("ratio", F.array(F.lit(0.25), F.lit(0.75))).alias("quartiles")
    )
    bands = dict(PROSE_BANDS)
    for row in found.where(F.col("n") >= LEARNED_TEXTS).collect():
        low, high = row["quartiles"]
        bands[row["class"]] = low - MARGIN * (high - low), high + MARGIN * (high - low)
    return bands


def judge_compression(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bands: Bands = PROSE_BANDS
) -> DataFrame:
    """Measures and verdict for every document, over its whole text.

    Returns the id, n_words, word_chars (characters in words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines equal to an earlier one), n_repeat_words
    (words in eight-word windows that the text holds twice), ratio (size over
    compressed size), base_failed (too few words or too many repeated ones)
    and kept. A text's verdict depends on nothing but the text and ``bands``. A null text
    counts as empty and is rejected for having no words. Every input row gives one
    row; other columns are not read.
    """
    kind = dict(docs.select(id_col).dtypes)[id_col]
    measured = docs.select(id_col, text_col).mapInArrow(lambda part: _measure(part, bands), f"id {kind}, {_COLUMNS}")
    return measured.withColumnRenamed("id", id_col)


def keep_prose(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bands: Bands = PROSE_BANDS
) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns."""
    names, kinds = docs.columns, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    ids, texts = names.index(id_col), names.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair = pa.record_batch([batch.column(ids), batch.column(texts)], ["id", "text"])
            kept = [part.column("kept") for part in _measure(iter([pair]), bands)]
            if kept:
                yield batch.filter(pa.chunked_array(kept).combine_chunks())

    return docs.mapInArrow(keep, kinds)


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text measures and whether the quality rules keep it."""
    return judge_compression(spark.read.parquet(f"{data_dir}/documents.parquet"))
