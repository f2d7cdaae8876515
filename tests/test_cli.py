"""The command-line runner writes a job's full result."""

from __future__ import annotations

import os

from filingspark import cli
from filingspark.sources import tables


def test_runner_knows_every_job():
    jobs = cli.available_jobs()
    for name in ("expense_summary", "load_warehouse", "stream_claims_totals", "year_links"):
        assert name in jobs
