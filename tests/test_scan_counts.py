"""Figures that need only one pass read their table once."""

from __future__ import annotations

import pytest

from vitrine import jobs


@pytest.mark.parametrize("job", [jobs.rating_by_demand, jobs.market_insights])
def test_listings_are_scanned_once(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
