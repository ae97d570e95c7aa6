"""Near-duplicate groups from SimHash fingerprints, looked up through a Golay code.

The perfect Golay code puts every 23-bit word within three bits of exactly one
codeword. A word's keys are the codewords of itself and of all words one bit
away: six at most, and two words that differ in up to two bits share one. A
64-bit fingerprint is cut into three segments. If two fingerprints differ in
up to two bits, one segment is equal in both, and the next one shares a
codeword; the two together make a key that few other fingerprints have.
Candidates with a common key are joined and their distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.llm import blocks
from armlift.llm.components import components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: (lowest bit, bits) of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Keys that more fingerprints share are linked through the words between them.
PAIRED_FINGERPRINTS = 50
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code.
GENERATOR = 0b101011100011


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Majority vote of the bits of all shingle hashes; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``doc`` and ``print``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = blocks.buffers(batch.column(1))
            found = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch([batch.column(0), blocks.as_long(np.array(found, np.uint64))], ["doc", "print"])

    kind = dict(docs.select(id_col).dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(run, f"doc {kind}, print long")


def _syndromes() -> np.ndarray:
    """Remainder of every power of x below 23 modulo the generator."""
    found = [1]
    while len(found) < 23:
        power = found[-1] << 1
        found.append(power ^ GENERATOR if power >> 11 else power)
    return np.array(found)


def codeword(words: np.ndarray) -> np.ndarray:
    """Index of the codeword nearest to each 23-bit word: its upper twelve bits."""
    bits = _syndromes()
    errors = np.zeros(2048, np.int64)
    for size in (1, 2, 3):
        for flips in combinations(range(23), size):
            errors[np.bitwise_xor.reduce(bits[list(flips)])] = sum(1 << flip for flip in flips)
    syndrome = np.zeros(len(words), np.int64)
    for place, remainder in enumerate(bits):
        syndrome ^= np.where(words >> place & 1, remainder, 0)
    return (words ^ errors[syndrome]) >> 11


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for every key of every fingerprint, without repeats."""
    rows, keys = [], []
    for number, (low, size) in enumerate(SEGMENTS):
        exact = (prints >> np.uint64(low)) & np.uint64((1 << size) - 1)
        low, size = SEGMENTS[(number + 1) % len(SEGMENTS)]
        fuzzy = ((prints >> np.uint64(low)) & np.uint64((1 << size) - 1)).astype(np.int64)
        near = fuzzy[:, None] ^ np.array([0, *(1 << place for place in range(23))])
        near = np.sort(codeword(near.ravel()).reshape(near.shape), axis=1)
        row, column = np.nonzero(np.diff(near, axis=1, prepend=-1))
        rows.append(row)
        keys.append((number << 40) | (exact.astype(np.int64)[row] << 12) | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            prints = batch.column(0).to_numpy()
            rows, keys = golay_keys(prints.view(np.uint64))
            yield pa.record_batch([pa.array(keys), pa.array(prints[rows])], ["key", "print"])


def close_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints up to ``distance`` bits apart.

    Fingerprints with a common key are paired and checked. A key that very many
    share is not paired, which would be quadratic: there, each fingerprint is
    linked to every word one bit (for distance 2) away, and fingerprints that
    meet in such a word are close by construction. Both ways find the same
    groups.
    """
    if not 0 <= distance <= 2:
        raise ValueError("the keys are complete for distances of 0 to 2 bits")
    keyed = prints.mapInArrow(_keyed, "key long, print long")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = keyed.join(sizes, "key")
    few = shared.where(F.col("uses") <= PAIRED_FINGERPRINTS)
    pairs = (
        few.select("key", F.col("print").alias("a"))
        .join(few.select("key", F.col("print").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b")
    )
    if distance == 0:
        return pairs
    masks = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), place) for place in range(64)))
    crowded = shared.where(F.col("uses") > PAIRED_FINGERPRINTS).select("print").distinct()
    met = crowded.select("print", F.explode(masks).alias("mask")).withColumn(
        "middle", F.col("print").bitwiseXOR(F.col("mask"))
    )
    if distance == 1:  # only a fingerprint itself may be the word between
        met = met.join(crowded.select(F.col("print").alias("middle")), "middle").selectExpr("print AS a", "middle AS b")
        return pairs.unionByName(met)
    first = met.groupBy("middle").agg(F.min("print").alias("b"), F.count("*").alias("n")).where("n > 1")
    return pairs.unionByName(met.join(first, "middle").selectExpr("print AS a", "b"))


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Fingerprint and group of every document.

    A-Z count as lower case, words are split at ASCII white space and shingles
    count as often as they occur. A text shorter than a shingle is one shingle;
    texts without words, null included, have fingerprint 0 and form a group.
    Documents are linked if their fingerprints differ in up to ``distance``
    bits. Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that can be reached over links. Every input row gives one
    row; a null id never names a group unless all ids in it are null. Other
    columns are not read.
    """
    found = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    distinct = found.groupBy("print").agg(F.min("doc").alias("first")).checkpoint()
    roots = components(close_fingerprints(distinct.select("print"), distance))
    grouped = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("print", "component_id")
    return found.join(named, "print").select(
        F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest id.

    Null ids come after all others, so such a row stays only if its whole group
    has none. Of rows that share the smallest id, one stays. Rows that share an
    id but belong to different groups are judged apart.
    """
    missing, body = F.col(id_col).isNull().alias("missing"), F.xxhash64(text_col).alias("body")
    row = F.struct(missing, F.col(id_col).alias("id"), body)
    marked = docs.select(row.alias("row"), F.struct("*").alias("doc"))
    found = near_duplicate_groups(marked.select("row", F.col("doc")[text_col].alias("text")), "row", "text")
    kept = marked.join(found.select(F.col("component_id").alias("row")).distinct(), "row", "left_semi")
    return kept.dropDuplicates(["row"]).select(*(F.col("doc")[name].alias(name) for name in docs.columns))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
