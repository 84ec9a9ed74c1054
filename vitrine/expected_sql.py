"""DuckDB statements of expected query results, keyed by query name.

Each statement states, independently of the Spark code, what the query of
the same name in :mod:`vitrine.jobs` returns, over the tables registered as
views under their own names. Queries whose result has no plain SQL statement (card
fields of parsed pages, approximate quantiles, streams) have none here.
"""

from __future__ import annotations

from vitrine.operators import cleaning_sql, market_sql, views_sql
from vitrine.sources import pages_sql, raw_sql


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL of its expected rows."""
    out: dict[str, str] = {}
    for module in (cleaning_sql, market_sql, views_sql, raw_sql, pages_sql):
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_"):
                out[attr[: -len("_SQL")].lower()] = value
    return out
