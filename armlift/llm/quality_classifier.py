"""Quality classifier with learned subword embeddings.

Every word, pair of neighbouring words and character n-gram is hashed to a row
of an embedding table. A document is the average of its rows, and a softmax
layer on that average gives the probability of good quality. Table and layer
are trained together by stochastic gradient descent in numpy, on a bounded
sample of labelled documents. Scoring needs one number for each row, so whole
documents of any length are scored in a single pass over their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.llm import blocks

BUCKET_BITS = 15
CHARACTER_GRAMS = (3, 4)
DIMENSIONS = 8
#: Largest number of labelled documents that training reads.
SAMPLE_ROWS = 3000
EPOCHS = 10
RATE = 0.5
THRESHOLD = 0.3


def features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, row bounds) for the words, word pairs and character n-grams of a block.

    A pair's hash does not depend on the order of its words, and a word next
    to itself always gives the same one: the classifier can learn what stutter
    means without having seen the word.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    starts, ends, rows = blocks.words(data, bounds)
    sums = blocks.prefix_hashes(blocks.byte_symbols(data))
    words = blocks.span_hashes(sums, starts, ends)
    yield (words >> shift).astype(np.int64), rows
    counts = np.maximum(np.diff(rows) - 1, 0)
    owner, place = blocks.spread(counts)
    first = rows[owner] + place
    yield (blocks.mix(words[first] ^ words[first + 1]) >> shift).astype(np.int64), _bounds(counts)
    for size in CHARACTER_GRAMS:
        counts = np.maximum(np.diff(bounds) - size + 1, 0)
        owner, place = blocks.spread(counts)
        first = bounds[owner] + place
        yield (blocks.span_hashes(sums, first, first + size) >> shift).astype(np.int64), _bounds(counts)


def _bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts)))


@dataclass(frozen=True)
class Model:
    """What each bucket adds to the log-odds of good quality, and the log-odds without any."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of good quality for every row of a block."""
        total, count = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
        for buckets, rows in features(data, bounds):
            sums = np.concatenate(([0.0], np.cumsum(self.weights[buckets])))
            total += sums[rows[1:]] - sums[rows[:-1]]
            count += np.diff(rows)
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -30, 30)))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 1) -> Model:
    """Fits embeddings and softmax layer to (buckets, shares, label) examples.

    The shares of a document add up to one, so its average embedding is their
    weighted sum. Without examples of both labels the model always answers
    with the share it has seen.
    """
    labels = np.array([label for _, _, label in examples])
    odds = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))) if len(labels) else 0.0
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(1 << BUCKET_BITS), odds)
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2)), np.array([0.0, odds])
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for number in rng.permutation(len(examples)):
            buckets, shares, label = examples[number]
            rate = RATE * (1 - step / steps)
            hidden = shares @ table[buckets]
            logits = hidden @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= rate * np.outer(hidden, error)
            bias -= rate * 0.1 * error
            # every embedding that took part moves, common ones not more than rare ones
            table[buckets] -= rate * np.minimum(shares * len(shares), 1)[:, None] * back
            step += 1
    return Model(table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each text and their shares, for training."""
    for batch in batches:
        buckets, shares = [], []
        for _, _, data, bounds in blocks.text_blocks(batch.column(0)):
            found = list(features(data, bounds))
            for row in range(len(bounds) - 1):
                own = np.concatenate([values[rows[row] : rows[row + 1]] for values, rows in found])
                distinct, counts = np.unique(own, return_counts=True)
                buckets.append(distinct.astype(np.int32))
                shares.append((counts / max(len(own), 1)).astype(np.float32))
        columns = [pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())), batch.column(1)]
        yield pa.record_batch(columns, ["buckets", "shares", "label"])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> Model:
    """Trains a model on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Only text and label are learned from. Rows with a null id or label, or
    without a document, are left out; a null text is empty.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(sample_rows)
    )
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("body"))
        .join(F.broadcast(chosen), "_id")
        .select("body", "label")
        .mapInArrow(_examples, "buckets array<int>, shares array<float>, label int")
        .toArrow()
    )
    examples = []
    for batch in rows.to_batches():
        buckets, shares = batch.column(0), batch.column(1).values.to_numpy()
        ids, bounds = buckets.values.to_numpy(), buckets.offsets.to_numpy()
        examples += [
            (ids[a:b], shares[a:b], label)
            for a, b, label in zip(bounds[:-1], bounds[1:], batch.column(2).to_pylist())
        ]
    # Spark returns the rows in any order; training should not depend on it
    examples.sort(key=lambda e: (len(e[0]), e[2], e[0].tobytes(), e[1].tobytes()))
    return train(examples)


def score_documents(
    docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """The id, ``score`` (probability of good quality) and ``predicted`` label of every document.

    Whole texts are scored. Empty and null texts get the score of a document
    without evidence. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in blocks.text_blocks(batch.column(1)):
                yield pa.record_batch(
                    [batch.column(0).slice(row, end - row), pa.array(model.scores(data, bounds))], ["id", "score"]
                )

    kind = dict(docs.select(id_col).dtypes)[id_col]
    found = docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, score double")
    return found.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row belongs to the fifth of all rows that labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score, learned from the labels outside the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit(docs, labels.where(~held_out()))
    return score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
