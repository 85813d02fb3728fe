"""Shared fixtures: one local Spark session with a private warehouse, DuckDB views."""

from __future__ import annotations

import os

import duckdb
import pytest

from layerline.session import build_session

BANKING_TABLES = [
    "districts", "bank_clients", "accounts", "disps", "cards", "loans", "payment_orders",
    "trans_records", "trans_messages", "account_updates", "loan_updates",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    conf = {"layerline.warehouse.dir": str(warehouse)}
    session = build_session("layerline-tests", master="local[*]", shuffle_partitions=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set("layerline.warehouse.dir", str(warehouse))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BANKING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_views(sf01)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_views(odd)
