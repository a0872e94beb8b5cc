"""Tests that writing a layer shuffles and buffers no more rows than its partition layout requires."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from shipledger.plans.recovery import medallion_resume
from shipledger.plans.silver import SILVER, facts_by_range, read_facts
from shipledger.session import SharedSettings, overridden
from shipledger.sources.tables import read_tables
from shipledger.sources.versions import by_key_range
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import make_small_tables, write_tables

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def hints(spark, monkeypatch, calls) -> list[tuple]:
    """Record DataFrame.hint calls while forcing the warehouse to treat every input as large."""
    monkeypatch.setattr("shipledger.sources.warehouse._UNSHUFFLED_BYTES", 0)
    return calls(type(spark.range(0)), "hint")


@pytest.mark.parametrize(("key", "shuffles"), [("id DIV 4", 0), ("id % 100", 1)])
def test_large_input_is_shuffled_only_if_not_clustered_by_key(
    spark, warehouse, hints, key, shuffles
):
    input_df = spark.range(0, 400, 1, 4).selectExpr(f"{key} AS id")
    warehouse.refresh("bronze.keys", input_df, layout=by_key_range("id", 10))
    stored_df = warehouse.read("bronze.keys")
    assert len(hints) == shuffles and stored_df.count() == 400
    assert all(path.endswith(".zstd.parquet") for path in stored_df.inputFiles())


def test_write_enables_concurrent_writers_to_avoid_sort_in_external_session(
    spark, warehouse, monkeypatch
):
    writer_limits = []

    def parquet_spy(writer, *args, original_parquet=DataFrameWriter.parquet, **kwargs):
        writer_limits.append(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with overridden(spark, {MAX_CONCURRENT_WRITERS_KEY: "0"}):
        warehouse.refresh(
            "bronze.keys", spark.range(0, 120, 1, 1), layout=by_key_range("id", 10)
        )
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    assert writer_limits == ["8"] and warehouse.read("bronze.keys").count() == 120


def test_shared_settings_stay_applied_until_last_context_exits(spark):
    settings = SharedSettings({MAX_CONCURRENT_WRITERS_KEY: "3"})
    with overridden(spark, {MAX_CONCURRENT_WRITERS_KEY: "0"}):
        first_context = settings.applied(spark)
        first_context.__enter__()
        with settings.applied(spark):
            first_context.__exit__(None, None, None)
            assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "3"
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"


def test_resumed_load_writes_without_extra_shuffle(
    spark, small_source, warehouse, hints
):
    runs = [
        row.completed_in_run
        for row in medallion_resume(spark, small_source, warehouse).collect()
    ]
    assert sorted(runs) == [1] * 5 + [2] * 2
    assert not hints


@pytest.fixture
def spread_source(tmp_path) -> str:
    """Write source tables with 30 ranges of 10 order keys, plus skewed, duplicate, missing and unreferenced keys."""
    tables = make_small_tables() | {
        "raw_lineitem": [
            {"l_orderkey": key, "l_suppkey": 100}
            for key in [*range(300), *[7] * 200, None]
        ],
        "raw_orders": [{"o_orderkey": key} for key in [*range(1, 300), 7, 999, None]],
    }
    return write_tables(tmp_path / "source", tables)


def test_facts_spanning_many_ranges_write_few_files_without_extra_shuffle(
    spark, spread_source, ranged, hints
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        medallion_resume(spark, spread_source, ranged)
    assert not [df for df, *_ in hints if "net_revenue" in df.columns]
    assert (
        len(ranged.read(SILVER).inputFiles())
        <= 30 + spark.sparkContext.defaultParallelism
    )
    assert_same_rows(
        collect_rows(ranged.read(SILVER)),
        collect_rows(read_facts(spark, spread_source)),
    )


def test_orders_join_and_key_range_partitioning_share_one_shuffle(
    shuffling_spark, odd_source, capsys
):
    facts_df = facts_by_range(
        read_tables(shuffling_spark, odd_source), by_key_range("order_key", 10).label
    )
    facts_df.explain()
    assert not re.search(
        r"Exchange hashpartitioning\(order_key", capsys.readouterr().out
    )
    assert_same_rows(
        collect_rows(facts_df), collect_rows(read_facts(shuffling_spark, odd_source))
    )
