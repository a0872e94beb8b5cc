from __future__ import annotations

import os

import pytest

from shipledger import Warehouse, build_session
from shipledger.files import generate_unique_name
from tests.tables import generate_edge_case_tables, make_small_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def sample_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), make_small_tables())


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        schema_prefix=f"{generate_unique_name('test')}_",
    )


@pytest.fixture
def ranged(warehouse) -> Warehouse:
    """Return a warehouse with key ranges narrow enough that even small tables span several partitions."""
    return Warehouse(
        warehouse.spark,
        warehouse.root,
        schema_prefix=warehouse.schema_prefix,
        keys_per_range=10,
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def scenario(request):
    """Return a (session, source) pair for sample, edge-case (auto-broadcast disabled) or empty tables."""
    session = request.getfixturevalue(
        "shuffling_spark" if request.param == "odd" else "spark"
    )
    return session, request.getfixturevalue(f"{request.param}_source")


@pytest.fixture
def calls(monkeypatch):
    """Spy on a function, recording each call's positional arguments before delegating to the original."""

    def spy_on(target, name: str) -> list[tuple]:
        call_args, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            call_args.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return call_args

    return spy_on
