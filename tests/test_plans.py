"""Plan shape: cleaning stays in the JVM and shuffles once."""

from __future__ import annotations

from tests.golden import golden_lines
from vitrine.config import CleaningConfig
from vitrine.operators.cleaning import clean_listings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python_and_with_one_exchange(spark):
    plan = _plan(clean_listings(golden_lines(spark), config=CleaningConfig()))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan
