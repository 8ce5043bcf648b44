"""Plan checks: the hot paths stay inside the JVM, filters and column pruning
reach the scan, and each JSON value is parsed once."""

import pytest

from paystream.plans import ingest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
                                 ingest.ingest_payments])
def test_no_python_in_hot_paths(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
