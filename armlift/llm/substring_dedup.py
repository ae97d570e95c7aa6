"""Removal of word passages that already stand in an earlier document.

Every run of fifty words is a window. Consecutive windows that share an anchor
are stored as one path; paths that repeat as a whole are matched at once, and
only the windows of paths that differ are joined one by one (``repeats``).
Before anything is removed, the words of a repeated span are compared at their
coordinates in the source document.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.llm import repeats

WINDOW_WORDS = 50
ANCHOR_WORDS = 20
_REPORT = pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])


def _count(words: bytes) -> int:
    return words.count(b" ") + 1 if words else 0


def _report(body: bytes, runs: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    if not runs:
        return _count(body), 0, body
    edges = [0, *(place for run in runs for place in run), len(body)]
    pieces = (body[a:b].strip(b" ") for a, b in zip(edges[::2], edges[1::2]))
    return _count(body), sum(_count(body[a:b]) for a, b in runs), b" ".join(filter(None, pieces))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Documents without the words of any ``window``-word passage that a smaller id holds too.

    Words are runs of anything but ASCII white space and are compared as they
    stand. Passages are judged on the input, not on what is left of it.
    Returns the id column, n_words, n_removed and ``text``, the kept words
    joined by one space. Only the two named columns are read. A null or blank
    text gives no words; texts shorter than the window stay whole, as do texts
    whose id is null. Ids should be unique: rows that share one never remove
    words from each other.
    """
    words = F.regexp_replace(F.coalesce(text_col, F.lit("")), r"[ \t\n\x0B\f\r]+", " ")
    texts = docs.select(F.col(id_col).alias("doc"), F.trim(words).cast("binary").alias("body"))
    spans = repeats.repeated_spans(
        texts.where("doc is not null"), repeats.word_units, window, min(ANCHOR_WORDS, window), within=False
    )
    return repeats.without_repeats(texts, spans, _report, _REPORT).select(
        F.col("doc").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of words it repeats and a digest of the words that stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
