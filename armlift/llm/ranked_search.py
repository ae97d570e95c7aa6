"""Ranked lexical search the other way round: every document is looked up in the queries.

The queries are few and the documents many, so the inverted index is built over the
queries' terms and sent to every task, and the documents stream through it once. A
document's term counts give its scores for all queries that share a term with it;
each task keeps a bounded heap of the best documents of every query, and the heaps are
merged at the end. Nothing is built or shuffled for the documents themselves.

Scores are BM25 in integers (b = 0.75, k1 about 0.8), so they do not depend on the order
in which documents and partial results are read.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armlift.llm.terms import term_lists, text_bytes

TOP = 10
#: Text of the queries that one pass over the documents answers; more queries take more passes.
QUERY_BYTES = 4 << 20
#: A term counts 1e9 * tf / (1000 * tf + 8 * m), m being 25 plus 75 for a document of average length.
GAIN, TERM_WEIGHT, LENGTH_WEIGHT = 1_000_000_000, 1000, 8
LENGTH_PERCENT = 75
#: Heaps of one query are merged in this many parts before the last merge.
MERGES = 16


def known_counts(text: bytes, known: dict[bytes, int]) -> tuple[int, dict[bytes, int]]:
    """Number of terms of a text, and how often each known one occurs."""
    size, counts = 0, Counter()
    for words in term_lists(text):
        size += len(words)
        counts.update(filter(known.__contains__, words))
    return size, counts


def corpus_statistics(docs: DataFrame, text_col: str, known: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each known term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = total = 0
        holding = np.zeros(len(known), np.int64)
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                size, counts = known_counts(text, known)
                filled, total = filled + (size > 0), total + size
                holding[[known[term] for term in counts]] += 1
        used = np.flatnonzero(holding)
        terms, counts = [-2, -1, *used.tolist()], [filled, total, *holding[used].tolist()]
        yield pa.record_batch([pa.array(terms, pa.int64()), pa.array(counts, pa.int64())], ["term", "n"])

    found = docs.select(text_col).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    sums = {row["term"]: row["n"] for row in found.collect()}
    return sums.pop(-2, 0), sums.pop(-1, 0), np.array([sums.get(term, 0) for term in range(len(known))], np.int64)


class QueryIndex:
    """Terms of the queries, each with the queries that hold it and what it adds to their scores."""

    def __init__(self, texts: list[bytes]):
        self.size = len(texts)
        counts = [Counter(term for words in term_lists(text) for term in words) for text in texts]
        self.terms = {term: number for number, term in enumerate(sorted(set().union(*counts)))}
        postings: list[list[tuple[int, int]]] = [[] for _ in self.terms]
        for query, terms in enumerate(counts):
            for term, uses in terms.items():
                postings[self.terms[term]].append((query, uses))
        self.postings = [np.array(p, np.int64).T for p in postings]

    def weigh(self, filled: int, total: int, holding: np.ndarray) -> None:
        """Sets each term's weight from how many documents hold it."""
        self.filled, self.total = filled, total
        weights = [math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) for df in holding.tolist()]
        self.postings = [(queries, uses * weight) for (queries, uses), weight in zip(self.postings, weights)]

    def scores(self, text: bytes) -> np.ndarray:
        """The text's score for every query."""
        size, counts = known_counts(text, self.terms)
        found = np.zeros(self.size, np.int64)
        if counts:
            m = 100 - LENGTH_PERCENT + LENGTH_PERCENT * size * self.filled // self.total
            for term, tf in counts.items():
                queries, weights = self.postings[self.terms[term]]
                found[queries] += weights * (GAIN * tf // (TERM_WEIGHT * tf + LENGTH_WEIGHT * m))
        return found


class _Last:
    """An id in reverse order, so that a heap drops the largest first; null ids are the largest."""

    __slots__ = ("value",)

    def __init__(self, value):
        self.value = value

    def __lt__(self, other: _Last) -> bool:
        if self.value is None or other.value is None:
            return self.value is None and other.value is not None
        return self.value > other.value


def _search(index: QueryIndex, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, _Last]]] = [[] for _ in range(index.size)]
        least = np.ones(index.size, np.int64)  # what a score must reach to enter the heap
        kind = None
        for batch in batches:
            ids, kind = batch.column(0), batch.column(0).type
            for row, text in enumerate(text_bytes(batch.column(1))):
                scores = index.scores(text)
                for query in np.flatnonzero(scores >= least).tolist():
                    entry, heap = (int(scores[query]), _Last(ids[row].as_py())), heaps[query]
                    if len(heap) < top:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == top:
                        least[query] = heap[0][0]
        best = [(query, last.value, score) for query, heap in enumerate(heaps) for score, last in heap]
        if best:
            queries, ids, scores = zip(*best)
            yield pa.record_batch([pa.array(queries), pa.array(ids, kind), pa.array(scores)], ["query", "id", "score"])

    return run


def _merge(found: DataFrame, top: int) -> DataFrame:
    """The best ``top`` rows of every query with their rank, merged in parts first."""
    order = (F.desc("score"), F.asc_nulls_last("id"))
    parts = Window.partitionBy("query", F.pmod(F.xxhash64("id"), F.lit(MERGES))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(
        F.col("rank") <= top
    )


def search(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    top: int = TOP,
) -> DataFrame:
    """The ``top`` highest-scoring documents of every query, with ``rank`` (from 1) and ``score``.

    All documents are scored over their whole texts; only scores above 0 count,
    and equal scores rank by ascending id, null ids last. Null and empty texts
    match nothing, and queries without a match give no row. Repeated rows count as
    often as they occur, on either side. Queries are read in passes of bounded size;
    if there are several, each stores its result in the checkpoint folder, so that
    only one pass's queries are in memory.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id_col).alias("item"), F.col(query_text_col).alias("body")).where("body <> ''")
    size = asked.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    passes = max(1, -(-size // QUERY_BYTES))
    kind, item_kind = dict(docs.select(id_col).dtypes)[id_col], dict(asked.dtypes)["item"]
    found = None
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item", "body"), F.lit(passes)) == number).collect()
        index = QueryIndex([row["body"].encode() for row in part])
        index.weigh(*corpus_statistics(docs, text_col, index.terms))
        names = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(part)], f"query long, item {item_kind}")
        hits = docs.select(id_col, text_col).mapInArrow(_search(index, top), f"query long, id {kind}, score long")
        hits = _merge(hits, top).join(names, "query").select(
            F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"
        )
        if passes > 1:
            hits = hits.checkpoint()
        found = hits if found is None else found.unionByName(hits)
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item by shared terms."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)
