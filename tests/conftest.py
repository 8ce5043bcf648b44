import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark():
    from paystream.session import build_session

    os.environ.setdefault("PYTHONPATH", str(ROOT))
    s = build_session("local[4]", app_name="paystream-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="paystream-tests-"),
                             "spark.sql.execution.pyspark.udf.faulthandler.enabled": "true"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")


def rows(df, *cols):
    """Rows of a DataFrame as a sorted list of tuples (None sorts first)."""
    cols = cols or df.columns
    out = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda t: tuple((x is not None, x) for x in t))


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    """Each model test runs on the regular tables and on the odd copy (nulls,
    repeated rows and repeated keys)."""
    return str(data_root / request.param)
