"""Near-duplicate groups and the benchmark search, against brute-force versions."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from armlift.llm import decontamination, simhash_dedup
from armlift.llm.components import components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(nodes, linked):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(sorted(nodes), 2):
        if linked(a, b):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)] + ["Été", "NAÏVE", "a,b"]
    texts = [None, "", "  ", "One", "one two", "One two"]
    for i in range(150):
        text = " ".join(rng.choices(words, k=rng.randint(1, 400)))
        if i % 3:
            text = rng.choice(texts[6:] or [text])
            text = text.upper() if i % 7 == 0 else text + f" {rng.choice(words)}"
        texts.append(text)
    rows = [(i * 5 + 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("clash"))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = brute_groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = simhash_dedup.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints
    }
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert simhash_dedup.near_duplicate_groups(docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(50)) for letter in "abcd")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (2, c), (2, c), (3, c), (3, d), (4, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({"row": F.lit("kept"), "_row": F.lit("kept"), "doc": F.lit("kept")})
    found = simhash_dedup.drop_near_duplicates(docs).collect()
    assert {tuple(r)[2:] for r in found} == {("kept",) * 3}
    kept = [tuple(r)[:2] for r in found]
    assert sorted(kept, key=lambda r: r[1]) == [(1, a), (None, b), (2, c), (3, d)]


@pytest.mark.parametrize("limit", [50, 1])
@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, limit, distance):
    monkeypatch.setattr(simhash_dedup, "PAIRED_FINGERPRINTS", limit)
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(150):
        near = rng.choice(sorted(prints))
        for place in rng.sample(range(64), rng.randint(1, 3)):
            near ^= 1 << place
        prints.add(near)
    signed = {int(np.uint64(p).view(np.int64)) for p in prints}
    links = simhash_dedup.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), distance)
    found = {r.node: r.root for r in components(links).collect()}
    close = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= distance
    assert {n: found.get(n, n) for n in signed} == brute_groups(signed, close)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 30)] + [(3, 3), (50, 51), (51, 50)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 30)} | {50: 50, 51: 50}


def test_benchmark_search_matches_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)] + ["The", "été"]
    prose = lambda n: rng.choices(words, k=n)
    items = [prose(rng.choice([5, 6, 9, 17, 40, 70, 300])) for _ in range(60)] + [prose(4), prose(2), prose(1), []]
    docs = [None, "", "too short"]
    for i in range(200):
        text = prose(rng.choice([10, 300, 6000]))
        if i % 2:
            item = list(rng.choice(items))
            if len(item) > 30 and i % 3 == 0:
                item[rng.randrange(len(item))] = "edit"
            at = rng.randint(0, len(text))
            text[at:at] = item
        docs.append(" ".join(text).upper() if i % 5 == 0 else "\n".join(text))
    docs.append("word " * 300_000)
    ids = {i: {n: decontamination.shingles(t or "", n) for n in (1, 2, 4, 5)} for i, t in enumerate(docs)}
    expected = {
        (d, i)
        for i, item in enumerate(items)
        if (size := min(len(item), 5)) and (wanted := decontamination.shingles(" ".join(item), size))
        for d, have in ids.items()
        if len(wanted & have[size]) >= 0.8 * len(wanted)
    }
    assert {len(items[i]) for _, i in expected} >= {1, 5, 6}
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").withColumn("item_id", F.lit(1))
    bench = spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (None, None)], "item_id long, text string"
    )
    for size in (decontamination.ITEM_BYTES, 8000):
        monkeypatch.setattr(decontamination, "ITEM_BYTES", size)
        pairs = decontamination.find_items(frame, bench)
        plan = pairs._jdf.queryExecution().optimizedPlan().toString()
        assert ("MapInArrow" in plan) == (size > 8000), "several passes must not hold their items until the end"
        found = pairs.collect()
        assert {(r[0], r[1]) for r in found} == expected
        assert len(found) == len(expected)
    kept = decontamination.drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == set(ids) - {d for d, i in expected if len(items[i]) > 4}
    assert decontamination.find_items(frame.limit(0), bench).collect() == []
    assert decontamination.find_items(frame, bench.limit(0)).collect() == []
