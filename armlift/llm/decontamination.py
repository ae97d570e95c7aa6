"""Search for benchmark items inside training documents.

A short item inside a long document has a tiny share of the document's
shingles, so MinHash values of whole texts would not meet. Items are therefore
partitioned by size, and each size class compares them with document windows of
matching length, where an item makes up a fifth of the shingles or more: the
chance that none of the hash functions agrees is below one in a million. Every
candidate is then checked against the whole document by its exact share of
shingles. Items of fewer words than a shingle are looked up as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.llm import blocks

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
HASHES = 80
#: Text of the items that one pass over the documents compares; more items take more passes.
ITEM_BYTES = 16 << 20
_FACTORS = np.random.default_rng(7).integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str | bytes, size: int = SHINGLE_WORDS) -> set[bytes]:
    """Distinct runs of five words, or of another size; A-Z count as lower case."""
    words = (text.encode() if isinstance(text, str) else text).lower().split()
    return {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}


def _shingle_hashes(
    data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all shingles of a block, and the bounds of each row in shingles."""
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    starts, ends, rows = blocks.words(data, bounds)
    sums = blocks.prefix_hashes(blocks.word_hashes(data, starts, ends))
    counts = np.maximum(np.diff(rows) - size + 1, 0)
    owner, place = blocks.spread(counts)
    first = rows[owner] + place
    hashes = blocks.span_hashes(sums, first, first + size)
    return (hashes >> np.uint64(32)).astype(np.uint32), np.concatenate(([0], np.cumsum(counts)))


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values, one row for each hash function, of the pieces that begin at ``starts``."""
    found = np.empty((HASHES, len(starts)), np.uint32)
    for i, factor in enumerate(_FACTORS):
        found[i] = np.minimum.reduceat(values * factor, starts)
    return found


class ItemIndex:
    """Benchmark items, with MinHash values by size class and hashes of the short ones.

    A class holds the items of up to as many shingles as its number, a power
    of two, and of more than half as many. Shingles are made again for the few items
    that are candidates, so an item takes little more memory than its text.
    """

    def __init__(self, items: list[tuple[object, str | None]]):
        self.items = [(key, text, min(n, SHINGLE_WORDS)) for key, text in items if (n := len((text or "").encode().split()))]
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        members: dict[int, list[int]] = {}
        short: dict[int, list[int]] = {}
        for number, (_, text, size) in enumerate(self.items):
            if size < SHINGLE_WORDS:
                short.setdefault(size, []).append(number)
            else:
                members.setdefault(1 << (len(shingles(text)) - 1).bit_length(), []).append(number)
        texts = lambda numbers: blocks.buffers(pa.array([self.items[n][1] for n in numbers]))
        for size, numbers in sorted(members.items()):
            values, rows = _shingle_hashes(*texts(numbers))
            found, numbers = signatures(values, rows[:-1]), np.array(numbers, np.int32)
            self.classes[size] = [(row[order], numbers[order]) for row in found for order in [np.argsort(row)]]
        for size, numbers in short.items():
            values = _shingle_hashes(*texts(numbers), size)[0]
            order = np.argsort(values)
            self.short[size] = values[order], np.array(numbers, np.int32)[order]

    def short_items(self, data: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) pairs where a short item's hash stands in the row."""
        found: set[tuple[int, int]] = set()
        for size, (known, numbers) in self.short.items():
            values, rows = _shingle_hashes(data, bounds, size)
            for at in np.flatnonzero(np.isin(values, known)):
                first, last = np.searchsorted(known, values[at]), np.searchsorted(known, values[at], "right")
                doc = int(np.searchsorted(rows, at, "right")) - 1
                found.update((doc, int(number)) for number in numbers[first:last])
        return found

    def candidates(self, values: np.ndarray, rows: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) pairs with a common MinHash value in some window.

        Windows are two pieces of the class's size long and start at every
        piece, so that each passage of that size lies inside one.
        """
        found: set[tuple[int, int]] = set()
        finest = min(self.classes, default=0)
        if not finest or not len(values):
            return found
        owner, place = blocks.spread(-(-np.diff(rows) // finest))
        pieces = signatures(values, rows[owner] + place * finest)
        for size, known in self.classes.items():
            group = place // (size // finest)
            starts = np.flatnonzero(np.diff(group, prepend=-1) | np.diff(owner, prepend=-1))
            coarse, doc = np.minimum.reduceat(pieces, starts, axis=1), owner[starts]
            joined = doc[1:] == doc[:-1]
            coarse[:, :-1] = np.where(joined, np.minimum(coarse[:, :-1], coarse[:, 1:]), coarse[:, :-1])
            for window, (item_values, numbers) in zip(coarse, known):
                first = np.minimum(np.searchsorted(item_values, window), len(item_values) - 1)
                for at in np.flatnonzero(item_values[first] == window):
                    last = np.searchsorted(item_values, window[at], "right")
                    found.update((int(doc[at]), int(number)) for number in numbers[first[at] : last])
        return found


def _search(index: ItemIndex, containment: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = lru_cache(maxsize=10_000)(lambda number: shingles(index.items[number][1], index.items[number][2]))
        for batch in batches:
            hits = []
            for row, _, data, bounds in blocks.text_blocks(batch.column(1)):
                texts: dict[tuple[int, int], set[bytes]] = {}
                pairs = index.candidates(*_shingle_hashes(data, bounds)) | index.short_items(data, bounds)
                for doc, number in sorted(pairs):
                    size, item = index.items[number][2], wanted(number)
                    if (doc, size) not in texts:
                        texts = {key: found for key, found in texts.items() if key[0] == doc}
                        texts[doc, size] = shingles(data[bounds[doc] : bounds[doc + 1]].tobytes(), size)
                    common = len(item & texts[doc, size])
                    if common >= containment * len(item):
                        hits.append((row + doc, number, common, len(item)))
            rows, numbers, common, sizes = zip(*hits) if hits else ([],) * 4
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(numbers, pa.int64()),
                    pa.array(common, pa.int64()),
                    pa.array(sizes, pa.int64()),
                ],
                ["id", "number", "n_common", "n_shingles"],
            )

    return run


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    An item is contained if at least ``containment`` of its distinct five-word
    shingles occur in the document; an item of fewer words is a single shingle. The items are the query set: they are read
    in passes of bounded size, and every pass searches all documents. If there
    are several, each stores its pairs in the checkpoint folder before the next
    items are read, so that only one pass's items are in memory. Returns
    the document id, the item id, n_common, n_shingles (of the item) and
    containment. Null and empty texts match nothing. Repeated rows give repeated pairs.
    """
    spark = docs.sparkSession
    queries = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("body")).where("body is not null")
    size = queries.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    passes = max(1, -(-size // ITEM_BYTES))
    kind, item_kind = dict(docs.select(id_col).dtypes)[id_col], dict(queries.dtypes)["item"]
    found = None
    for number in range(passes):
        part = queries.where(F.pmod(F.xxhash64("item", "body"), F.lit(passes)) == number).collect()
        index = ItemIndex([(row["item"], row["body"]) for row in part])
        names = spark.createDataFrame(
            [(i, key) for i, (key, _, _) in enumerate(index.items)], f"number long, item {item_kind}"
        )
        hits = docs.select(id_col, text_col).mapInArrow(
            _search(index, containment), f"id {kind}, number long, n_common long, n_shingles long"
        )
        hits = hits.join(names, "number").select(
            F.col("id").alias(id_col),
            F.col("item").alias(item_id_col),
            "n_common",
            "n_shingles",
            (F.col("n_common") / F.col("n_shingles")).alias("containment"),
        )
        if passes > 1:
            hits = hits.checkpoint()
        found = hits if found is None else found.unionByName(hits)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; rows with a null id stay.

    Items of fewer than five words are no reason to drop a document, as they stand in
    many by chance.
    """
    long = items.where(F.size(F.split(F.trim("text"), r"\s+")) >= SHINGLE_WORDS)
    hits = find_items(docs, long, id_col, text_col).select(id_col).distinct()
    return docs.join(hits, id_col, "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_items(docs, items)
