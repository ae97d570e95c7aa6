"""Days of the stored facts are replaced from rows that are computed once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from armlift.session import PART_SIZE, expanding_session
from armlift.sources import storage


def test_replaced_days_are_computed_once(spark, tmp_path):
    days = [dt.date(2024, 3, n) for n in (11, 12, 13)]
    path, counted = f"{tmp_path}/facts", spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counted.add(batch.num_rows)
            yield batch

    storage.replace_fact_days(spark.createDataFrame([(day, 1) for day in days], "day date, n int"), path, days)
    new = spark.createDataFrame([(days[0], 2), (days[0], 3)], "day date, n int").mapInArrow(count, "day date, n int")
    storage.replace_fact_days(new, path, days[:2])
    found = spark.read.schema("n int, day date").parquet(path)
    assert sorted((r.day, r.n) for r in found.collect()) == [(days[0], 2), (days[0], 3), (days[2], 1)]
    assert counted.value == 2


def test_rows_that_multiply_are_dealt_into_small_parts(spark):
    beside = expanding_session(spark)
    assert beside.conf.get(PART_SIZE) != spark.conf.get(PART_SIZE)
    assert beside.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert beside.range(10).agg(F.sum("id")).first()[0] == 45
