"""The fact build sorts its rows in parts that fit in memory."""

from __future__ import annotations

from armlift.plans import inputs
from armlift.session import PART_SIZE


def test_facts_are_sorted_in_small_parts(spark, small_dir, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(inputs.storage, "write_fact_table", lambda facts, path: written.append(facts))
    inputs.write_facts(spark, small_dir, str(tmp_path), inputs.STANDARD_BUILD)
    (facts,) = written
    assert facts.sparkSession.conf.get(PART_SIZE) == "6m"
    assert spark.conf.get(PART_SIZE) != "6m"
