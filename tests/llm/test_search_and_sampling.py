"""Fingerprints, resampling and ranked search, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from armlift.llm import importance_resampling, minhash_fingerprints, ranked_search, terms

#: Only A-Z are lower-cased; every other character beyond ASCII is part of a term.
LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
WORDS = ["The", "the", "été", "ÉTÉ", "x1", "9", " ", "run", "日本"] + [f"n{i}" for i in range(40)]


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def made_up_texts(rng, count):
    texts = [None, "", " .,\n", "one", "One", "a-b_c", "x" * 5000, "long " * 4000]
    while len(texts) < count:
        words = rng.choices(WORDS, [60 / (i + 1) for i in range(len(WORDS))], k=rng.choice([3, 19, 20, 21, 80, 400]))
        texts.append("".join(w + rng.choice([" ", ", ", "\n", "-"]) for w in words))
    return texts + texts[-5:]


def test_terms_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    texts = made_up_texts(random.Random(1), 40)
    for size in (1 << 20, 7, 1):
        monkeypatch.setattr(terms, "PIECE_BYTES", size)
        for text in texts:
            text = (text or "")[:2000]
            found = [word.decode() for piece in terms.term_lists(text.encode()) for word in piece]
            assert found == plain_terms(text)


def plain_features(text):
    words = plain_terms(text)
    return [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def plain_resample(docs, target):
    have, want = Counter(), Counter()
    for text in docs.values():
        have.update(plain_features(text))
    for text in target:
        want.update(plain_features(text))
    s, t = have.total(), want.total()
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (s + 10000) / ((have[b] + 1) * (t + 10000))))
    rows = {}
    for i, text in docs.items():
        found = plain_features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((i for i in docs if len(plain_terms(docs[i])) >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: n + 1 for n, i in enumerate(able[: 25 * len(able) // 100])}
    return {(i, *row, rank.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("pivots", [16, 1])
def test_resampling_matches_sorting_everything(spark, monkeypatch, pivots):
    rng = random.Random(5)
    texts = made_up_texts(rng, 300)
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.repartition(5).withColumns({"score": F.lit("clash"), "id": F.lit(1), "rank": F.lit(None)})
    target = [None, "", *made_up_texts(rng, 20)]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    monkeypatch.setattr(importance_resampling.select_key, "__defaults__", (pivots,))
    found = importance_resampling.resample(docs, items).collect()
    assert len(found) == len(texts)
    assert {tuple(r) for r in found} == plain_resample({i * 3: t for i, t in enumerate(texts)}, target)


def test_resampling_of_repeated_rows_null_ids_and_empty_tables(spark):
    body = " ".join(f"w{i}" for i in range(30))
    rows = [(7, body)] * 9 + [(None, body)] * 4 + [(None, None), (1, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = importance_resampling.resample(docs, docs.select("text")).collect()
    assert len(found) == len(rows)
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    empty = docs.limit(0)
    assert importance_resampling.resample(empty, docs).collect() == []
    assert {r["rank"] for r in importance_resampling.resample(docs.where("text = 'short'"), empty).collect()} == {None}


def plain_search(docs, items, top=10):
    counts = {i: Counter(plain_terms(t)) for i, t in docs.items()}
    n_docs, total = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    found = set()
    for item, text in items.items():
        scores = []
        for i, own in counts.items():
            m = 25 + 75 * own.total() * n_docs // total if own else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m))
                for t in plain_terms(text)
                if t in own
            )
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top])}
    return found


@pytest.mark.parametrize("size", [4 << 20, 2000])
def test_search_matches_scoring_every_pair(spark, monkeypatch, size):
    rng = random.Random(6)
    texts, asked = made_up_texts(rng, 250), made_up_texts(rng, 30) + ["unknown words only"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    frame = frame.withColumns({"query": F.lit("clash"), "item_id": F.lit(0), "score": F.lit(0)})
    items = spark.createDataFrame(list(enumerate(asked)), "item_id int, text string").withColumn("doc_id", F.lit(5))
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", size)
    found = ranked_search.search(frame, items).collect()
    assert {tuple(r) for r in found} == plain_search(dict(enumerate(texts)), dict(enumerate(asked)))


def test_search_with_ties_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox"), (4, "red fox"), (4, "red fox"), (2, "red fox"), (9, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "fox"), (1, "fox"), (None, "red"), (3, None)], "item_id long, text string")
    found = ranked_search.search(docs, items, top=3).select("item_id", "rank", "doc_id").collect()
    best = [(1, 2), (2, 4), (3, 4)]
    assert sorted(found, key=str) == sorted([(i, *b) for i in (1, 1, None) for b in best], key=str)
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []


def plain_shingles(text):
    words = (text or "").translate(LOWER).split()
    return {tuple(words[max(0, i - 4) : i + 1]) for i in range(len(words))}


def test_fingerprints_estimate_the_share_of_common_shingles(spark):
    rng = random.Random(8)
    rows = []
    for i in range(60):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 4, 30, 900]))]
        other = words[: len(words) * rng.randint(0, 4) // 4] + [f"v{i}" for _ in range(rng.randint(0, 30))]
        rows.append((i, " ".join(words), "\n".join(other).upper()))
    rows += [(60, None, ""), (61, "", "a b"), (62, "x " * 200_000, "x " * 200_000), (None, "a", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, other string").withColumn("fingerprint", F.lit(0))
    found = minhash_fingerprints.compare_texts(frame, "text", ["other"], ["doc_id"]).collect()
    assert len(found) == len(rows)
    expected = {i: (plain_shingles(a), plain_shingles(b)) for i, a, b in rows}
    for row in found:
        a, b = expected[row.doc_id]
        share = len(a & b) / len(a | b) if a | b else 1.0
        assert row.other_jaccard == pytest.approx(share)
        assert row.other_likeness == pytest.approx(share, abs=0.25)
        assert (row.fingerprint == row.other_fingerprint) == (row.other_likeness == 1.0)
    near = [r.other_likeness - r.other_jaccard for r in found]
    assert abs(sum(near) / len(near)) < 0.02
    assert minhash_fingerprints.compare_texts(frame.limit(0), "text", ["other"], ["doc_id"]).collect() == []


@pytest.mark.parametrize("paired", [50, 3])
def test_near_copy_groups_match_comparing_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(minhash_fingerprints, "PAIRED_TEXTS", paired)
    rng = random.Random(9)
    texts = [None, "", "one", "One", " ".join(f"w{i}" for i in range(300)), " ".join(f"v{i}" for i in range(40))]
    while len(texts) < 150:  # chains of edits, so that some texts are alike only by way of others
        words = (rng.choice(texts[2:]) or "").split()
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            words[rng.randrange(len(words))] = f"e{rng.randrange(900)}"
        texts.append(" ".join(words))
    rows = [(i * 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"band": F.lit("x"), "doc": F.lit(1)})
    sets = {i: plain_shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    found = minhash_fingerprints.near_copy_groups(docs).collect()
    assert {tuple(r) for r in found} == {(i, find(i)) for i in sets} and len(found) == len(rows)
    assert minhash_fingerprints.near_copy_groups(docs.limit(0)).collect() == []
