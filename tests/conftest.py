import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lendwise-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables next to the scale folders")
    return folder


TABLES = ["loans_raw", "rate_observations", "irr_cache", "risk_scores", "eval_runs"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    return v


def same_rows(left, right, rel=1e-9, abs_tol=1e-9):
    """Compare two row lists as multisets, doubles within a tolerance."""
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"

    def key(r):
        return tuple((0, "") if x is None else (1, str(_norm(x))) for x in r)

    a = sorted((tuple(r) for r in left), key=key)
    b = sorted((tuple(r) for r in right), key=key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if math.isnan(x) and math.isnan(y):
                    continue
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            elif hasattr(x, "year") and hasattr(y, "year"):
                assert str(x)[:19] == str(y)[:19], (ra, rb)
            else:
                assert x == y, (ra, rb)
