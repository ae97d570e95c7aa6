"""The order of report rows and the keys of stored requests."""

from __future__ import annotations

import datetime as dt
import hashlib
from itertools import product

from armlift.config import LEVEL_NAMES, METRICS
from armlift.plans import experiment_jobs
from armlift.plans.inputs import STANDARD_EXPERIMENT
from armlift.schemas import ANALYSIS_REQUESTS


def test_report_rows_are_numbered_in_listed_order(spark, small_dir):
    rows = experiment_jobs.ordered_report(spark, small_dir).collect()
    spec = STANDARD_EXPERIMENT
    listed = product(LEVEL_NAMES, spec.control_ids, spec.test_ids, METRICS)
    assert {r.row_no: tuple(r)[1:5] for r in rows} == dict(enumerate(listed, 1)) and len(rows) == 120
    plain = {tuple(r)[:4]: tuple(r) for r in experiment_jobs.analyze_experiment(spark, small_dir).collect()}
    assert {tuple(r)[1:5]: tuple(r)[1:] for r in rows} == plain
