"""Cleaning, reduction and membership rules on small rows built here, against plain Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from armlift import schemas
from armlift.config import BuildSpec
from armlift.operators import cleaning, facts

SPEC = BuildSpec(start_day=dt.date(2024, 3, 4), end_day=dt.date(2024, 3, 10))
D1, D2, OUT = dt.date(2024, 3, 5), dt.date(2024, 3, 6), dt.date(2024, 3, 20)
TS = dt.datetime(2024, 3, 6, 12, 0)

# Made-up cart rows: (event_id, show_uid, day, pp, test_buckets, ware_md5, block_id, filter_code, state_code)
ROWS = [
    (1, "a", D1, 200, "55410,0,1", "w1", "b1", 0, 1),
    (2, "b", D2, 200, "55410,0,2", "w1", "b1", None, None),  # same offer and block as 1: dropped
    (3, "c", D1, 7, "55411,0,3;", "w1", "b2", 1, 1),  # fraud: never competes
    (4, "d", D2, 7, "55411,0,4", "w1", "b2", 0, 1),  # kept: the fraud row 3 does not displace it
    (5, " ", D1, 7, "55412,0,5", None, None, 0, 1),  # spaces are not blank
    (6, "e", D1, 7, "55412,0,6", None, None, 0, 1),  # NULL offer and block equal row 5's: dropped
    (7, "", D1, 7, "55412,0,7", "w2", "b3", 0, 1),  # blank impression
    (8, "f", D1, 7, None, "w2", "b4", 0, 1),  # no memberships
    (9, "g", D1, 7, "55412,0,9", "w2", "b5", 0, 0),  # staff
    (10, "h", OUT, 7, "55412,0,1", "w2", "b6", 0, 1),  # outside the days
    (11, "i", D1, None, "junk;055410,1;;55413,0,x", "w3", "b7", 0, 1),
    (11, "i", D1, None, "junk;055410,1;;55413,0,x", "w3", "b7", 0, 1),  # replayed copy
]


def _carts(spark):
    rows = [(*r, TS) for r in ROWS]
    fields = ["event_id", "show_uid", "day", "pp", "test_buckets", "ware_md5", "block_id", "filter_code", "state_code"]
    df = spark.createDataFrame(rows, [*fields, "arrived_at"])
    return df.select(
        *[
            (df[f.name] if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.CART_LOG.fields
        ]
    )


def _brute_clean():
    def passes(r):
        eid, uid, day, pp, tb, ware, block, fc, sc = r
        return (
            SPEC.start_day <= day <= SPEC.end_day
            and (fc is None or fc == 0)
            and (sc is None or sc == 1)
            and uid not in (None, "")
            and tb not in (None, "")
        )

    best = {}
    for r in filter(passes, ROWS):
        key = (r[5], r[6])
        if key not in best or r[0] < best[key][0]:
            best[key] = r
    return sorted(r[0] for r in best.values())


def test_clean_events_follow_the_rules(spark):
    got = sorted(r.event_id for r in cleaning.clean_cart_events(_carts(spark), SPEC).collect())
    assert got == _brute_clean() == [1, 4, 5, 11]


def test_membership_tokens_keep_empty_pieces_and_short_tokens(spark):
    clean = cleaning.clean_cart_events(_carts(spark), SPEC).where("event_id = 11")
    got = [
        (r.token_pos, r.test_bucket_id, r.test_bucket_split_id)
        for r in facts.membership_tokens(clean).orderBy("token_pos").collect()
    ]
    expected = []
    for pos, token in enumerate("junk;055410,1;;55413,0,x".split(";")):
        fields = token.split(",")
        expected.append((pos, fields[0], fields[2] if len(fields) > 2 else None))
    assert got == expected


def test_placement_flags_never_null(spark):
    clean = cleaning.clean_cart_events(_carts(spark), SPEC)
    flagged = facts.with_placement_flags(clean, SPEC.levels).collect()
    for r in flagged:
        assert r.pp_do is not None and r.pp_km is not None and r.pp_market is not None
        if r.pp is None:
            assert not (r.pp_do or r.pp_km or r.pp_market)
        assert (not r.pp_do or r.pp_km) and (not r.pp_km or r.pp_market)
