"""The dashboard report agrees with the standalone queries."""

from __future__ import annotations

import json

import pytest

from tests.conftest import data_dir
from vitrine import jobs
from vitrine.plans.report import PER_LISTING


def test_report_sections_match_queries(spark):
    d = data_dir("sf0.01")
    sections = {r.section: r for r in jobs.market_report(spark, d).collect()}
    for name, row in sections.items():
        direct = getattr(jobs, name)(spark, d)
        assert row.rows == direct.count(), name
        if name in PER_LISTING:
            assert row.content is None
            continue
        got = json.loads(row.content)
        want = [json.loads(x) for x in direct.toJSON().collect()]
        key = lambda r: json.dumps(r, sort_keys=True)
        assert len(got) == len(want), name
        for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
            assert g.keys() == w.keys(), name
            for k in g:
                if isinstance(g[k], float):
                    assert g[k] == pytest.approx(w[k]), (name, k)
                else:
                    assert g[k] == w[k], (name, k)
