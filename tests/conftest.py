import os
import tempfile

import duckdb
import pytest

from staylens.config import build_session

TABLES = ("listings", "listing_calendar", "neighbourhoods", "scoring_requests", "listing_snapshots")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    store = tempfile.mkdtemp(prefix="staylens-tests-")
    session = build_session(
        "local[8]",
        spark_sql_shuffle_partitions="8",
        spark_staylens_store=store,
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(store, "_checkpoints"))
    yield session
