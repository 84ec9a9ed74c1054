"""Every query with an SQL statement of its result matches it, on the
regular tables and on the small copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from vitrine import jobs
from vitrine.expected_sql import expected_sql

_SQL = expected_sql()

# Rounded means may round either way within 1e-9 of a midpoint.
_ROUNDED = {"vw_brand_summary", "brand_summary_by_file", "vw_top_sellers"}


def _job(name):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, name, folder):
    d = data_dir(folder)
    tol = 0.0100001 if name in _ROUNDED else 1e-9
    assert_same_rows(_job(name)(spark, d), d, _SQL[name], tol)
