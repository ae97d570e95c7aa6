"""MinHash fingerprints of whole texts, and what they say about how alike two texts are.

A text is the set of its shingles: every word together with up to four words before
it, so that short texts have as many shingles as words. Each of many universal hash
functions orders all possible shingles in its own way, and a fingerprint keeps the
smallest value of each. Two texts agree in a value as often as they share shingles: the
share of equal values estimates their Jaccard similarity.

To find near copies in a collection, fingerprints are cut into bands. Texts that agree in
a whole band meet in a Spark join, and their exact similarity decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlift.llm import blocks
from armlift.llm.components import components

SHINGLE_WORDS = 5
#: Bands of a fingerprint; texts that agree in all values of one band are compared.
BANDS, BAND_VALUES = 25, 5
HASHES = BANDS * BAND_VALUES
MIN_SIMILARITY = 0.8
#: Up to this many different texts in a band are all paired; more are compared with the first of them.
PAIRED_TEXTS = 50
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _rng.integers(0, 2**64, HASHES, dtype=np.uint64)


def shingle_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block of texts, and the bounds of each text in them; A-Z count as lower case."""
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    starts, ends, rows = blocks.words(data, bounds)
    sums = blocks.prefix_hashes(blocks.word_hashes(data, starts, ends))
    last = np.arange(len(starts))
    first = np.maximum(last - SHINGLE_WORDS + 1, np.repeat(rows[:-1], np.diff(rows)))
    return blocks.span_hashes(sums, first, last + 1), rows


def signatures(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Fingerprints, one row of 16-bit values for each text; texts without words get all zeros.

    A hash function multiplies and adds modulo 2**64; its upper half orders the
    shingles, and the lower 16 bits of that half are kept.
    """
    found = np.zeros((len(rows) - 1, HASHES), np.uint16)
    filled = np.flatnonzero(np.diff(rows))
    if len(filled):
        for number, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
            least = np.minimum.reduceat(hashes * factor + offset, rows[filled])
            found[filled, number] = (least >> np.uint64(32)).astype(np.uint16)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal values of each pair of fingerprints: an estimate of their texts' similarity."""
    return (a == b).mean(axis=1)


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact similarity of two sets of distinct hashes; two empty ones are equal."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) + len(b) else 1.0


def as_text(found: np.ndarray) -> pa.Array:
    """Fingerprints as hexadecimal digits, four for each value."""
    return pa.array([row.tobytes().hex() for row in found.astype(">u2")], pa.string())


def _hashed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """What ``shingle_hashes`` finds in a column."""
    data, offsets = blocks.buffers(column)
    return shingle_hashes(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The distinct shingle hashes of every text."""
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _fingerprinted(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Fingerprint and distinct shingle hashes of every text of a column."""
    found = _hashed(column)
    return signatures(*found), _distinct(*found)


def compare_texts(rows: DataFrame, text_col: str, other_cols: list[str], keep: list[str]) -> DataFrame:
    """Fingerprints the text of every row and says how alike it is to the row's other texts.

    Returns the columns ``keep`` and ``fingerprint``, then for each other column c
    ``c_fingerprint``, ``c_likeness`` (from the fingerprints) and ``c_jaccard`` (the
    exact share of common shingles). Whole texts are read; a null text is empty, and
    two empty texts are equal. Equal texts have equal fingerprints. Memory depends on
    the longest text, not on the number of rows.
    """
    texts = [text_col, *other_cols]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, _, _ in blocks.text_blocks(batch.column(len(keep))):
                part = batch.slice(row, end - row)
                own, shingles = _fingerprinted(part.column(len(keep)))
                columns = [*part.columns[: len(keep)], as_text(own)]
                for number in range(len(keep) + 1, len(keep) + len(texts)):
                    other, others = _fingerprinted(part.column(number))
                    exact = [jaccard(a, b) for a, b in zip(shingles, others)]
                    columns += [as_text(other), pa.array(likeness(own, other)), pa.array(exact, pa.float64())]
                yield pa.record_batch(columns, names)

    kept = rows.select(*keep)
    fields = [f"`{name}` {kind}" for name, kind in kept.dtypes] + ["fingerprint string"]
    for name in other_cols:
        fields += [f"`{name}_fingerprint` string", f"`{name}_likeness` double", f"`{name}_jaccard` double"]
    names = [*keep, "fingerprint", *(f"{c}_{kind}" for c in other_cols for kind in ("fingerprint", "likeness", "jaccard"))]
    return rows.select(*keep, *texts).mapInArrow(run, ", ".join(fields))


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key of each text's shingle set, and a hash of every band of its fingerprint."""
    for batch in batches:
        for row, end, _, _ in blocks.text_blocks(batch.column(1)):
            part = batch.slice(row, end - row)
            found, shingles = _fingerprinted(part.column(1))
            keys = [hashlib.md5(own.tobytes()).digest() for own in shingles]
            sums = blocks.prefix_hashes(found.ravel().astype(np.uint64) + np.uint64(1))
            starts = np.arange(0, len(sums) - 1, BAND_VALUES)
            bands = blocks.span_hashes(sums, starts, starts + BAND_VALUES) + np.tile(
                np.arange(BANDS, dtype=np.uint64), len(found)
            )
            bounds = pa.array(np.arange(len(found) + 1) * BANDS, pa.int32())
            columns = [part.column(0), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(bounds, blocks.as_long(bands))]
            yield pa.record_batch([*columns, part.column(1)], ["doc", "shingles", "bands", "body"])


def _alike(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, _, _ in blocks.text_blocks(batch.column(2)):
                part = batch.slice(row, end - row)
                sides = (_distinct(*_hashed(part.column(side))) for side in (2, 3))
                alike = pa.array([jaccard(a, b) >= similarity for a, b in zip(*sides)], pa.bool_())
                yield pa.record_batch([part.column(0), part.column(1), alike], ["a", "b", "alike"])

    return run


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """The id of every document and ``group_id``, the smallest id reachable over near copies.

    Two texts are near copies if at least ``similarity`` of their distinct shingles are
    common. Texts with equal shingles are compared once. In a band that many different
    texts share, all are compared with the first; if some are unlike it, the others are
    compared with the next, until those left are alike and therefore connected. So a
    large group of copies takes one comparison for each text, and no link between groups
    is lost. Pairs of exactly 0.8 meet in a band with a chance above 0.9999. Null and
    empty texts form one group; a null id names a group only if it has no other. Every
    row gives one row; other columns are not read. Needs spark.checkpoint.dir.
    """
    kind = dict(docs.select(id_col).dtypes)[id_col]
    schema = f"doc {kind}, shingles binary, bands array<long>, body string"
    marked = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body")).mapInArrow(_banded, schema)
    texts = marked.select("doc", "shingles", "bands").checkpoint()
    distinct = texts.groupBy("shingles").agg(F.min("doc").alias("first"), F.first("bands").alias("bands")).checkpoint()
    members = distinct.select(F.explode("bands").alias("band"), "shingles")
    links = bodies = None
    while True:
        heads = members.groupBy("band").agg(F.min("shingles").alias("head"), F.count("*").alias("uses"))
        shared = members.join(heads.where("uses > 1"), "band").checkpoint()
        few, many = shared.where(F.col("uses") <= PAIRED_TEXTS), shared.where(F.col("uses") > PAIRED_TEXTS)
        pairs = few.selectExpr("band", "shingles AS a").join(few.selectExpr("band", "shingles AS b"), "band").where("a < b")
        pairs = pairs.select("a", "b").unionByName(many.where("head < shingles").selectExpr("head AS a", "shingles AS b"))
        pairs = pairs.distinct().checkpoint()
        if bodies is None:  # later rounds compare no other texts than the first
            met = shared.select("shingles").distinct()
            bodies = marked.select("shingles", "body").join(met, "shingles", "left_semi")
            bodies = bodies.dropDuplicates(["shingles"]).checkpoint()
        for side in ("a", "b"):
            pairs = pairs.join(bodies.selectExpr(f"shingles AS {side}", f"body AS body_{side}"), side)
        pairs = pairs.select("a", "b", "body_a", "body_b")
        tested = pairs.mapInArrow(_alike(similarity), "a binary, b binary, alike boolean").checkpoint()
        found = tested.where("alike").select("a", "b")
        links = found if links is None else links.unionByName(found)
        unlike = many.join(tested.where("NOT alike").selectExpr("a AS head", "b AS shingles"), ["head", "shingles"], "left_semi")
        members = many.where("head < shingles").join(unlike.select("band").distinct(), "band", "left_semi")
        members = members.select("band", "shingles").checkpoint()
        if members.isEmpty():
            break
    roots = components(links).withColumnRenamed("node", "shingles")
    named = distinct.join(roots, "shingles", "left").withColumn("root", F.coalesce("root", "shingles"))
    groups = named.groupBy("root").agg(F.min("first").alias("group_id"))
    return texts.join(named.join(groups, "root").select("shingles", "group_id"), "shingles").select(
        F.col("doc").alias(id_col), "group_id"
    )
