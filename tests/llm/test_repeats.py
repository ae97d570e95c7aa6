"""Removal of repeated passages and byte strings, against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from armlift.llm import repeats, substring_dedup, suffix_dedup


def brute_words(docs, window):
    """Kept text and number of removed words by listing every window."""
    split = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in docs}
    first = {}
    for doc in sorted(split):
        for i in range(len(split[doc]) - window + 1):
            first.setdefault(tuple(split[doc][i : i + window]), doc)
    out = {}
    for doc, found in split.items():
        gone = set()
        for i in range(len(found) - window + 1):
            if first[tuple(found[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out[doc] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    return out


def brute_bytes(docs, window):
    """Kept bytes, removed bytes and removed runs by listing every string."""
    bodies = {doc: (text or "").encode() for doc, text in docs}
    first = {}
    for doc in sorted(bodies):
        for i in range(len(bodies[doc]) - window + 1):
            first.setdefault(bodies[doc][i : i + window], (doc, i))
    out = {}
    for doc, body in bodies.items():
        gone = bytearray(len(body))
        for i in range(len(body) - window + 1):
            if first[body[i : i + window]] < (doc, i):
                gone[i : i + window] = b"\1" * window
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[doc] = (len(body), sum(gone), runs, bytes(b for b, g in zip(body, gone) if not g))
    return out


def made_up_docs(seed=5, count=60):
    """Texts with copies, edited copies, shared passages, long repeats and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["the", "a", "of", "été", "naïve", "x", "and", "run"] + [f"w{i}" for i in range(300)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, docs = prose(70), []
    for i in range(count):
        text = prose(rng.randint(0, 250))
        kind = i % 6
        if kind == 1 and docs:
            text = rng.choice(docs)[1].split()
        if kind == 2 and docs:
            text = [w if rng.random() > 0.01 else "edit" for w in rng.choice(docs)[1].split()]
        if kind == 3:
            text = text[:40] + passage[rng.randint(0, 9) :] + text[40:]
        if kind == 4:
            text = text + ["ha"] * rng.randint(0, 200) + text
        docs.append((i * 3 - 20, rng.choice([" ", "  ", "\n", "\t "]).join(text)))
    docs += [(5001, None), (5002, ""), (5003, " \n\t "), (5004, "aaaa" * 200), (5005, "ab" * 300 + "ba" * 200)]
    rng.shuffle(docs)
    return docs


@pytest.fixture(scope="module")
def docs():
    return made_up_docs()


def frame(spark, rows):
    # a clashing extra column: the operators read only the two named ones
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("x")).repartition(3)


def test_repeated_words_match_listing_every_window(spark, docs):
    for window in (50, 7):
        found = substring_dedup.remove_repeated_passages(frame(spark, docs), window=window).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == brute_words(docs, window)


def test_repeated_bytes_match_listing_every_string(spark, docs):
    for window in (100, 33):
        found = suffix_dedup.remove_repeated_bytes(frame(spark, docs), window=window).collect()
        assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found} == brute_bytes(docs, window)


def test_anchors_with_many_surroundings_are_matched_exactly(spark, docs, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SORTED_PATHS", 2)
    found = suffix_dedup.remove_repeated_bytes(frame(spark, docs)).collect()
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found} == brute_bytes(docs, 100)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(None, text), (None, text), (1, text), (1, text), (2, text)]
    words = substring_dedup.remove_repeated_passages(frame(spark, rows)).collect()
    assert sorted((r[0] or 0, r[2]) for r in words) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 80)]
    size = len(text)
    found = suffix_dedup.remove_repeated_bytes(frame(spark, rows)).collect()
    assert sorted((r[0] or 0, r[2]) for r in found) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, size)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeated_passages(empty).collect() == []
    assert suffix_dedup.remove_repeated_bytes(empty).collect() == []


def test_a_span_that_differs_from_its_source_is_not_removed():
    body = b"one two three"
    good = {"start": 0, "size": 3, "digest": hashlib.md5(b"one").digest()}
    bad = {"start": 4, "size": 3, "digest": hashlib.md5(b"too").digest()}
    assert repeats.removed_runs(body, [bad, good]) == [(0, 3)]
