"""Stored results read back exactly: the cube cache, the CSV export and the partial rebuild."""

from __future__ import annotations

import os
from dataclasses import replace
from armlift.plans.inputs import (
    STANDARD_BUILD,
    STANDARD_EXPERIMENT,
    fact_table,
    fact_version,
)
from armlift.sources import  storage


def _same_bag(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_build_keeps_levels_of_its_own(spark, odd_dir):
    spec = replace(STANDARD_BUILD, levels={**STANDARD_BUILD.levels, "pp_search": (7, 22)})
    table = fact_table(spark, odd_dir, spec)
    assert set(table.columns) == {*fact_table(spark, odd_dir).columns, "pp_search"}
    assert table.where("pp_search").count() == table.where("pp IN (7, 22)").count() > 0
    assert _same_bag(table.drop("pp_search"), fact_table(spark, odd_dir))
