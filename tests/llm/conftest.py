from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def split_spark(spark):
    """Return a session with auto-broadcast and AQE partition coalescing disabled, and small Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    return session


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)
