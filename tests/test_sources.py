from __future__ import annotations

from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shipledger import Source
from shipledger.files import HadoopDirectory
from shipledger.operators.frames import create_local_dataframe
from shipledger.plans.gold import supplier_rollup
from shipledger.scratch import (
    get_scratch_root,
    staged,
    staged_briefly,
    stage_with_metrics,
)
from shipledger.session import overridden
from shipledger.sources.delimited import parse_lines
from shipledger.sources.tables import read_table
from tests.comparison import collect_rows


def test_source_supports_custom_table_name_and_format(spark, small_source, tmp_path):
    orders_df = read_table(spark, small_source, "orders")
    orders_df.write.orc(str(tmp_path / "purchases.orc"))
    orc_source = Source(str(tmp_path), "orc", names={"orders": "purchases"})
    assert collect_rows(read_table(spark, orc_source, "orders")) == collect_rows(
        orders_df
    )


def test_delimited_lines_are_parsed_strictly(spark):
    # The malformed lines are synthetic test data.
    expected = {
        " -7 | 1.005 |2024-02-29| NULL ": (
            -7,
            Decimal("1.01"),
            date(2024, 2, 29),
            "NULL",
        ),
        "007|-1.005|0001-01-01|\tx": (7, Decimal("-1.01"), date(1, 1, 1), "\tx"),
        f"|0.{'4' * 60}||": (None, Decimal("0.44"), None, None),
        "|||": (None, None, None, None),
        "": "field_count",
        "1|2|2024-01-01|a|b": "field_count",
        "id|amount|day|note": "id",
        "2147483648|||": "id",
        "+1|||": "id",
        "1\n|||": "id",
        "٣|||": "id",
        "|1e3||": "amount",
        "|.5||": "amount",
        "|9999999999999999.995||": "amount",
        "||2023-02-29|": "day",
        "||2024-1-05|": "day",
    }
    column_types = {
        "id": "int",
        "amount": "decimal(18,2)",
        "day": "date",
        "note": "string",
    }
    parsed_df = parse_lines(
        create_local_dataframe(spark, [(text,) for text in expected], "text string"),
        "text",
        column_types,
    )
    outcomes = {
        text: tuple(values) if outcome == "accepted" else outcome
        for text, *values, outcome in collect_rows(parsed_df)
    }
    assert outcomes == expected


def test_staging_writes_under_shared_scratch_root(spark):
    staged_df, metrics = stage_with_metrics(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10}
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )


def test_temporary_staging_removes_only_its_own_directory(spark):
    retained_df = staged(spark.range(3))
    with staged_briefly(spark.range(5)) as temp_df:
        assert temp_df.count() == 5
        staging_dir = HadoopDirectory(spark, temp_df.inputFiles()[0].rpartition("/")[0])
    assert not staging_dir.exists()
    assert retained_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=spark_context
    )
    assert get_scratch_root(configured_spark) == "hdfs:///scratch/shipledger"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_overridden_settings_are_restored(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    original_conf = spark.conf.getAll
    with overridden(spark, settings):
        assert settings.items() <= spark.conf.getAll.items()
    assert spark.conf.getAll == original_conf
