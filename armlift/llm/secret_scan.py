"""Secret scans over versioned texts, with a ledger of what was scanned before.

A text is addressed by its SHA-256 digest, so copies and unchanged versions
share one entry. The ledger holds the findings for every pair of digest and
rule version. A scan reads the ledger, searches only pairs it lacks, appends
them, and joins the findings back to every path that holds the text. Raising
RULES_VERSION after a rule change scans everything again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armlift.session import shared_root

RULES_VERSION = "1"
#: (kind, pattern, group whose length counts, shortest length); the order breaks ties.
RULES = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
MASK = "[SECRET]"
SPANS = "array<struct<start:int,rank:int,end:int>>"
#: Parts that the rows of one text are joined in.
SPREAD = 16


#: Numbers that are folded at a time.
CHUNK = 256


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """0, then what ``merge`` makes of 0 and the first number, of that and the second, and so on.

    A fold copies all it has collected at every step, so it runs over short pieces of
    the array, which are joined afterwards.
    """
    last = lambda found: F.element_at(found, -1)
    pieces = F.sequence(F.lit(0), F.floor(F.size(values) / CHUNK).cast("int"))

    def fold(piece: Column, whole: Column) -> Column:
        add = lambda found, value: F.concat(found, F.array(merge(last(found), value)))
        return F.aggregate(F.slice(whole, piece * CHUNK + 1, CHUNK), F.array(F.lit(0)), add)

    def join(found: Column, part: Column) -> Column:
        return F.concat(found, F.transform(F.slice(part, 2, CHUNK), lambda value: merge(last(found), value)))

    return F.aggregate(F.zip_with(pieces, F.array_repeat(values, F.size(pieces)), fold), F.array(F.lit(0)), join)


def rule_spans(text: Column, rank: int) -> Column:
    """Spans of one rule's matches in code points, as structs of start, rule rank and end.

    The pieces between the matches give their positions: a match starts after
    all pieces and matches before it.
    """
    _, pattern, group, shortest = RULES[rank]
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )

    length = lambda part: F.coalesce(F.char_length(part), F.lit(0))
    before = running(F.transform(found, lambda item: length(item["gap"]) + length(item["hit"])), lambda a, b: a + b)

    def span(item: Column, at: Column) -> Column:
        start = at + length(item["gap"])
        place = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + length(item["hit"])).alias("end"))
        return F.when(F.char_length(item["part"]) >= shortest, place)

    return F.when(text.rlike(pattern), F.array_compact(F.zip_with(found, before, span))).otherwise(F.array().cast(SPANS))


def search(blobs: DataFrame) -> DataFrame:
    """Adds ``spans``, all findings in ``text`` by start and then by rule."""
    return blobs.withColumn(
        "spans", F.array_sort(F.concat(*(rule_spans(F.col("text"), rank) for rank in range(len(RULES)))))
    )


def update_ledger(texts: DataFrame, ledger: str) -> DataFrame:
    """Scans the texts whose digests the ledger lacks and returns the whole ledger.

    ``texts`` has ``blob`` and ``text``. Two scans that run at once may both
    add a digest; readers take one entry each.
    """
    spark = texts.sparkSession
    columns = f"blob string, rules string, spans {SPANS}"
    texts.limit(0).select("blob", F.lit("").alias("rules"), F.lit(None).cast(SPANS).alias("spans")).write.mode(
        "append"
    ).parquet(ledger)  # an empty part, so that a new ledger can be read
    known = spark.read.schema(columns).parquet(ledger).where(F.col("rules") == RULES_VERSION)
    unseen = texts.dropDuplicates(["blob"]).join(known.select("blob"), "blob", "left_anti")
    search(unseen).select("blob", F.lit(RULES_VERSION).alias("rules"), "spans").write.mode("append").parquet(ledger)
    return (
        spark.read.schema(columns).parquet(ledger).where(F.col("rules") == RULES_VERSION).dropDuplicates(["blob"])
    )


def new_ledger(spark: SparkSession) -> str:
    """A fresh ledger folder on the cluster's shared storage."""
    return f"{shared_root(spark)}/secret-ledger-{uuid.uuid4().hex}"


def scan(docs: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """``doc``, all columns of a row of ``docs``, and ``spans``, the secrets in its text.

    ``ledger`` is a folder on shared storage that later scans of newer versions
    pass again. A null text is empty. Offsets count code points, ends are
    exclusive. Findings are joined back in SPREAD parts for each digest, so that
    the copies of a common text do not meet in one task.
    """
    text = F.coalesce(text_col, F.lit(""))
    blob = F.sha2(text, 256)
    findings = update_ledger(docs.select(blob.alias("blob"), text.alias("text")), ledger)
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    findings = findings.where(F.size("spans") > 0).select("blob", "spans", parts)
    part = F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int")
    return (
        docs.select(F.struct("*").alias("doc"), blob.alias("blob"), part.alias("part"))
        .join(findings, ["blob", "part"], "left")
        .select("doc", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
    )


def mask(text: Column, spans: Column) -> Column:
    """``text`` with MASK in place of every span; overlapping spans get one mask.

    The pieces between the spans are cut from a form of the text that takes four bytes
    for each character, where a place is found without counting from the start.
    """
    before = running(F.transform(spans, lambda span: span["end"]), F.greatest)

    def gap(span: Column, at: Column) -> Column:
        piece = F.struct(at.alias("start"), span["start"].alias("end"))
        return F.when(span.isNull() | (span["start"] >= at), piece)

    gaps = F.array_compact(F.zip_with(spans, before, gap))
    wide = F.encode(text, "UTF-32")

    def piece(gap: Column, whole: Column) -> Column:
        end = F.coalesce(gap["end"] * 4, F.octet_length(whole))
        return F.decode(F.substring(whole, gap["start"] * 4 + 1, end - gap["start"] * 4), "UTF-32")

    return F.array_join(F.zip_with(gaps, F.array_repeat(wide, F.size(gaps)), piece), MASK)


def redact(docs: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with every secret in ``text_col`` replaced by MASK.

    Overlapping secrets get one mask. Texts without secrets stay as they are,
    null included.
    """
    text = F.col("doc")[text_col]
    masked = F.when(F.size("spans") > 0, mask(text, F.col("spans"))).otherwise(text)
    columns = (masked if name == text_col else F.col("doc")[name] for name in docs.columns)
    return scan(docs, ledger, text_col).select(*(c.alias(name) for c, name in zip(columns, docs.columns)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number and the places of the secrets in its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kinds = F.array(*(F.lit(kind) for kind, *_ in RULES))
    count = lambda rank: F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")
    place = lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))
    return (
        scan(docs, new_ledger(spark))
        .select("doc.doc_id", F.col("spans").alias("found"), F.array_join(F.transform("spans", place), ",").alias("spans"))
        .select(
            "doc_id",
            count(0).alias("n_assign"),
            count(1).alias("n_access"),
            count(2).alias("n_hex"),
            F.sha2("spans", 256).alias("base_sha256"),
            "spans",
        )
    )
