import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

from hourwise.session import prepare_session
from hourwise.sources.tables import table_path

os.environ["TZ"] = "UTC"
time.tzset()

RAW_TABLES = ("usage_samples", "cost_records", "aws_products", "azure_prices", "forecast_requests",
              "action_requests", "alert_dismissals", "scaling_actions", "forecast_models",
              "model_trees", "policy_weights")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("hourwise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hourwise-test-ckpt-"))
    prepare_session(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str, extra_views: dict | None = None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    for name, sql in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {sql}")
    return con


def rows_of(df, cols, digits=9):
    """Spark rows as sorted tuples, floats rounded for comparison."""
    return _norm([tuple(r[c] for c in cols) for r in df.select(*cols).collect()], digits)


def duck_rows(con, sql, cols, digits=9):
    res = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return _norm(res, digits)


def _norm(rows, digits):
    import datetime
    import math

    def fix(v):
        if isinstance(v, float):
            if math.isnan(v):
                return "nan"
            return round(v, digits) + 0.0
        if isinstance(v, datetime.datetime):
            if v.tzinfo is not None:
                v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            return v
        if isinstance(v, list):
            return tuple(fix(x) for x in v)
        return v
    return sorted((tuple(fix(v) for v in r) for r in rows), key=repr)


def assert_same(df, con, sql, cols, tol=1e-9):
    """Spark result and DuckDB statement hold the same rows; floats compared with a tolerance."""
    import datetime
    import math

    def norm(v):
        if isinstance(v, datetime.datetime) and v.tzinfo is not None:
            return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if isinstance(v, list):
            return tuple(v)
        return v

    got = [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    exp = [tuple(norm(v) for v in r) for r in con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()]
    assert len(got) == len(exp)
    keys = [i for i, v in enumerate(got[0] if got else []) if not isinstance(v, float)]

    def key(r):
        return repr(tuple(r[i] for i in keys))
    got.sort(key=key)
    exp.sort(key=key)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is b, (g, e)
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (g, e)
                else:
                    assert math.isclose(a, float(b), rel_tol=tol, abs_tol=tol), (g, e)
            else:
                assert a == b, (g, e)
