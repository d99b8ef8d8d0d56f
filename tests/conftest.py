import os

import duckdb
import pytest

from wardlens.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SERVICE_TABLES = ("admissions", "upload_lines", "event_messages", "estimate_requests", "stats_snapshots")


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="wardlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SERVICE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
