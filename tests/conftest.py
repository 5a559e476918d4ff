import os
import tempfile

import duckdb
import pytest

from disputelens.session import build_session

INPUTS = ("dispute_filings", "provider_registry", "case_reviews", "state_codes", "csv_lines", "name_searches")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="disputelens-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="disputelens-tests-"))
    yield session


def data_dir(name: str) -> str:
    return f"{data_root()}/{name}"


def duck(name: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(name)}/{t}.parquet'")
    return con
