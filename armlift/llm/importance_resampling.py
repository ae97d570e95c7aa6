"""Draws the documents that look most like a target collection.

Every text is a bag of hashed features: its terms and pairs of neighbouring
terms. A feature's gain is the logarithm of how much more common its bucket is in
the target than in the corpus. A document's weight is its mean gain. Gumbel noise,
fixed by the document's id, is added to the weight, so that taking the highest
scores draws without replacement in proportion to the exponentiated weights.

The k-th highest score is found without sorting the corpus: random keys split the
rows that are still in question, exact counts above, at and below every one of them
tell between which two the k-th key lies, and the next round looks only there. Only
the rows drawn are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.llm.terms import term_lists, text_bytes

BUCKETS = 10_000
#: Gains, weights and scores are integers, in thousandths.
SCALE = 1000
MIN_WORDS = 20
PERCENT = 25
SEED = 7
#: Random keys that one round of the search for the k-th score compares.
PIVOTS = 16


def features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """(terms, feature hashes) of each piece of a text: all terms, and all pairs of neighbours joined by a space."""
    last = None
    for words in term_lists(text):
        if not words:
            continue
        singles = list(map(crc32, words))
        before = singles if last is None else [last, *singles]
        following = words[1:] if last is None else words
        pairs = [crc32(word, crc32(b" ", start)) for word, start in zip(following, before)]
        yield len(words), np.array(singles + pairs, np.uint32)
        last = singles[-1]


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                for _, hashes in features(text):
                    np.add.at(counts, hashes % buckets, 1)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = docs.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of the smoothed share of each bucket in the target over that in the corpus, in thousandths."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.array([math.floor(SCALE * math.log(value)) for value in ratio], np.int64)


def gumbel_noise(id_col: str, seed: int = SEED) -> Column:
    """Noise in thousandths from the first 32 bits of a digest of seed and id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(share)))


def score_documents(
    docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED
) -> DataFrame:
    """``id``, n_words, n_features, weight and score of every row. Without features the weight is 0."""
    size = len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in text_bytes(batch.column(1)):
                words = count = total = 0
                for terms, hashes in features(text):
                    words, count, total = words + terms, count + len(hashes), total + int(gains[hashes % size].sum())
                rows.append((words, count, total // max(count, 1)))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column(0), *map(pa.array, columns)], ["id", "n_words", "n_features", "weight"])

    kind = dict(docs.select(id_col).dtypes)[id_col]
    found = docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long")
    return found.withColumn("score", F.col("weight") + gumbel_noise("id", seed))


def _above(score, key) -> Column:
    """Whether a row comes before (score, key): a higher score, then a smaller id, null ids last."""
    tied = F.col("score") == score
    earlier = F.col("id").isNotNull() if key is None else F.coalesce(F.col("id") < F.lit(key), F.lit(False))
    return (F.col("score") > score) | (tied & earlier)


def _at(score, key) -> Column:
    return (F.col("score") == score) & F.col("id").eqNullSafe(F.lit(key))


def select_key(rows: DataFrame, k: int, pivots: int = PIVOTS) -> tuple:
    """(score, id) of the k-th row by descending score and ascending id; k counts from 1.

    ``rows`` has ``id`` and ``score`` and at least k rows. Each round narrows the
    rows in question to those between two neighbouring pivots, on average to some
    2 / ``pivots`` of them; only the pivots reach the driver.
    """
    left = rows.select("id", "score")
    turn = 0
    while True:
        turn += 1
        keys = left.orderBy(F.xxhash64("id", "score", F.lit(turn)), "id").limit(pivots).distinct().collect()
        keys = sorted(((row["score"], row["id"]) for row in keys), key=lambda p: (-p[0], p[1] is None, p[1]))
        counts = left.agg(*(F.count_if(test(*key)) for key in keys for test in (_above, _at))).first()
        low = high = None
        for number, key in enumerate(keys):
            above, equal = counts[2 * number], counts[2 * number + 1]
            if above < k <= above + equal:
                return key
            if k <= above:
                high = key
                break
            low, passed = key, above + equal
        if low is not None:
            left, k = left.where(~_above(*low) & ~_at(*low)), k - passed
        if high is not None:
            left = left.where(_above(*high))


def ranked(rows: DataFrame) -> DataFrame:
    """Adds ``rank``: 1, 2, 3... by descending score, ascending id, null ids last.

    The rows are sorted in ranges; a row's rank is its place in its range after the
    rows of all ranges before it.
    """
    order = (F.desc("score"), F.asc_nulls_last("id"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = placed.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = dict(placed.groupBy(part.alias("part")).count().collect())
    starts, before = [], 0
    for number in range(parts):
        starts.append(before)
        before += sizes.get(number, 0)
    start = F.get(F.lit(np.array(starts, np.int64)), part.cast("int"))
    return placed.withColumn("rank", start + row + 1).drop("_place")


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``min_words`` terms, likest to ``target`` first.

    Returns the id, n_features, weight, score and rank of every document; rows not
    drawn have no rank. Null and empty texts have no features and weight 0. Of rows
    that agree in score and id, as many are drawn as there is room for. Other
    columns are not read. Needs spark.checkpoint.dir.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    rows = score_documents(docs, gains, id_col, text_col, seed).checkpoint()
    able = F.col("n_words") >= min_words
    k = rows.where(able).count() * percent // 100
    columns = (F.col("id").alias(id_col), "n_features", "weight", "score")
    unranked = F.lit(None).cast("long").alias("rank")
    if not k:
        return rows.select(*columns, unranked)
    key = select_key(rows.where(able), k)
    drawn = able & (_above(*key) | _at(*key))
    winners = ranked(rows.where(drawn)).select(*columns, F.when(F.col("rank") <= k, F.col("rank")).alias("rank"))
    return winners.unionByName(rows.where(~drawn).select(*columns, unranked))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts, and the rank of those drawn."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target)
