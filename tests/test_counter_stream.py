"""Counters of click memberships follow every change of an offer's survivor."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from armlift.plans.inputs import STANDARD_BUILD
from armlift.schemas import CLICK_LOG
from armlift.session import state_session
from armlift.streaming import counter_stream

DAY = dt.date(2024, 3, 5)


def click(event_id, block, buckets, day=DAY):
    at = dt.datetime(2024, 3, 6)
    return (event_id, f"u{event_id}", day, 210, 213, 100, buckets, "offer", block, 0, 1, 5, 0, at)


def test_totals_of_survivors_follow_the_rule_for_one_event(spark):
    # Made-up membership lists: repeated bucket, leading zero, junk, short token, empty piece.
    lists = ["55410,0,1;055410,0,2;junk;55411,0;;99999999999,0,1", "55411", ";", "55410,0,1"]
    want = Counter(), Counter()
    for text in lists:
        for day, bucket, tokens, events in counter_stream.survivor_counts(DAY, text, -1):
            want[0][day, bucket] += tokens
            want[1][day, bucket] += events
    rows = spark.createDataFrame([(DAY, text) for text in lists], "day date, test_buckets string")
    found = counter_stream.survivor_totals(rows, -1).collect()
    assert {(r.day, r.test_bucket_id): (r.tokens, r.events) for r in found} == {
        key: (want[0][key], want[1][key]) for key in want[0]
    }


def test_a_survivor_displaced_twice_leaves_nothing_behind(spark, tmp_path):
    session = state_session(spark, 2)
    later = DAY + dt.timedelta(1)
    batches = [
        [click(30, "a", "1,0,1;1,0,2"), click(31, None, "1,0,1")],
        [click(20, "a", "2,0,1", later), click(40, "a", "9,0,1"), click(30, "a", "1,0,1;1,0,2")],
        [click(10, "a", "3,0,1"), click(15, "a", "8,0,1"), click(5, None, "4,0,1")],
        [click(10, "a", "3,0,1")],
    ]
    found = []
    for rows in batches:
        session.createDataFrame(rows, CLICK_LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        counter_stream.start_counter_stream(
            session, f"{tmp_path}/landing", f"{tmp_path}/counters", f"{tmp_path}/checkpoint", STANDARD_BUILD
        ).awaitTermination()
        counters = counter_stream.read_counters(session, f"{tmp_path}/counters").collect()
        found.append(sorted((r.day, r.test_bucket_id, r.tokens, r.events) for r in counters))
    assert found == [
        [(DAY, 1, 3, 2)],
        [(DAY, 1, 1, 1), (later, 2, 1, 1)],
        [(DAY, 3, 1, 1), (DAY, 4, 1, 1)],
        [(DAY, 3, 1, 1), (DAY, 4, 1, 1)],
    ]
