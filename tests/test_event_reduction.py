"""The reduction to one event per offer and page block deals events out before it sorts them."""

from __future__ import annotations

from armlift.operators import cleaning

FIELDS = "event_id long, ware_md5 string, block_id string"

# Made-up events: keys that are filled, partly NULL and wholly NULL, each with repeats and one copy
EVENTS = [
    (n, ware, block)
    for first, (ware, block) in enumerate(
        [("w1", "b1"), ("w1", "b2"), ("w2", "b1"), ("w1", None), (None, "b1"), (None, None), ("", "b1"), ("w1", "")]
    )
    for n in (first + 30, first + 10, first + 10, first + 20)
]


def _below_shuffles(plan: str) -> list[str]:
    """The steps between each scan of the log and the first shuffle of its rows."""
    parts, steps = [], []
    for line in reversed(plan.split("\n")):
        if "Scan parquet" in line:
            steps = []
        elif "Exchange" in line and steps is not None:
            parts.append("\n".join(steps))
            steps = None
        elif steps is not None:
            steps.append(line)
    return parts


def test_one_event_of_each_offer_and_block_is_left(spark):
    first = {}
    for n, *key in EVENTS:
        first[tuple(key)] = min(n, first.get(tuple(key), n))
    left = cleaning.dedup_events(spark.createDataFrame(EVENTS, FIELDS).repartition(3))
    assert sorted(r.event_id for r in left.collect()) == sorted(first.values())


def test_only_events_without_a_full_key_are_sorted_before_the_shuffle(spark, tmp_path):
    spark.createDataFrame(EVENTS, FIELDS).write.parquet(f"{tmp_path}/events")
    left = cleaning.dedup_events(spark.read.schema(FIELDS).parquet(f"{tmp_path}/events"))
    parts = _below_shuffles(left._jdf.queryExecution().executedPlan().toString())
    assert len(parts) == 2
    (unsorted,) = [part for part in parts if "Sort" not in part]
    (reduced,) = [part for part in parts if "Sort" in part]
    assert "isnotnull(ware_md5" in unsorted and "isnotnull(block_id" in unsorted
    assert "WindowGroupLimit" in reduced
