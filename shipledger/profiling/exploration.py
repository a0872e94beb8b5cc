"""Profile a source in a single job, to check its data quality before loading it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shipledger.operators.frames import union_by_name
from shipledger.profiling.grain import count_grains, largest_grains, summarize_grains
from shipledger.profiling.key_quality import (
    profile_geography_keys,
    line_key_quality,
    profile_parent_keys,
)
from shipledger.profiling.preview import get_first_preview_rows
from shipledger.profiling.relationships import (
    ORDER_FK,
    SUPPLIER_FK,
    compute_geography_coverage,
    compute_fk_coverage,
)
from shipledger.profiling.structure import list_columns, count_table_rows
from shipledger.profiling.values import (
    LINE_AMOUNTS,
    LINE_DATES,
    describe_numeric_columns,
    compute_value_ranges,
)
from shipledger.scratch import staged_briefly
from shipledger.session import run_concurrently
from shipledger.sources.tables import SourceLike, read_named_tables
from shipledger.sources.warehouse import Target, Warehouse

LAYER = "exploration"

_ROW_COUNTS = "table_row_counts"
_COUNTER_REPORTS = (
    "key_quality_lineitem",
    "key_quality_orders",
    "key_quality_supplier",
    "key_quality_geography",
    "fk_lineitem_orders",
    "fk_lineitem_supplier",
    "fk_supplier_geography",
    "grain_summary",
)


def write_reports(warehouse: Warehouse, tables: dict[str, DataFrame]) -> None:
    """Store all fourteen reports on the five named tables, as ``exploration.<report>``."""
    spark = warehouse.spark
    lines, orders, supplier, nation, region = tables.values()
    grain_reports = {
        "key_quality_lineitem": line_key_quality,
        "grain_summary": summarize_grains,
        "grain_top": largest_grains,
    }
    standalone_reports = {
        "preview_first_rows": lambda: get_first_preview_rows(
            lines, supplier, nation, region
        ),
        "fk_lineitem_orders": lambda: compute_fk_coverage(ORDER_FK, lines, orders),
        "fk_lineitem_supplier": lambda: compute_fk_coverage(
            SUPPLIER_FK, lines, supplier
        ),
        "fk_supplier_geography": lambda: compute_geography_coverage(
            supplier, nation, region
        ),
        "key_quality_orders": lambda: profile_parent_keys("orders", orders),
        "key_quality_supplier": lambda: profile_parent_keys("supplier", supplier),
        "key_quality_geography": lambda: profile_geography_keys(nation, region),
        "numeric_summary": lambda: describe_numeric_columns(lines, LINE_AMOUNTS),
        "date_ranges": lambda: compute_value_ranges(lines, LINE_DATES),
        _ROW_COUNTS: lambda: count_table_rows(tables),
        "schema_report": lambda: list_columns(spark, tables),
    }

    def write_report(name: str) -> None:
        warehouse.replace(f"{LAYER}.{name}", standalone_reports[name]())

    write_grain_reports = partial(
        _write_reports_in_one_query, warehouse, count_grains(lines), grain_reports
    )
    run_concurrently(
        spark,
        lambda job: job(),
        [
            write_grain_reports,
            *(partial(write_report, name) for name in standalone_reports),
        ],
    )


def _write_reports_in_one_query(
    warehouse: Warehouse, rows: DataFrame, reports: Mapping[str, Callable]
) -> None:
    """Write small reports on a large aggregate, computing them in one query to reuse its shuffle without caching."""
    report_dfs = {name: build_report(rows) for name, build_report in reports.items()}
    with staged_briefly(
        union_by_name(
            df.withColumn("report", lit(name)) for name, df in report_dfs.items()
        )
    ) as combined_reports:

        def write_report(name: str) -> None:
            warehouse.replace(
                f"{LAYER}.{name}",
                combined_reports.where(col("report") == name).select(
                    *report_dfs[name].columns
                ),
            )

        run_concurrently(warehouse.spark, write_report, report_dfs)


def read_report_counters(warehouse: Warehouse) -> DataFrame:
    """Return the row counts and all counters of the stored single-row reports as ``report``, ``metric``, ``value``."""

    def read_counters(report: str) -> DataFrame:
        df = warehouse.read(f"{LAYER}.{report}")
        if report != _ROW_COUNTS:
            df = df.unpivot(
                [],
                [name for name, dtype in df.dtypes if dtype == "bigint"],
                "metric",
                "value",
            )
        return df.select(lit(report), "*").toDF("report", "metric", "value")

    return union_by_name(
        run_concurrently(
            warehouse.spark, read_counters, [_ROW_COUNTS, *_COUNTER_REPORTS]
        )
    )


def source_exploration(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Write every exploration report for the five source tables and return their counters in long format.

    Data quality issues are reported but never fail the job. The sources, bronze, silver and gold are not modified.
    """
    warehouse = Warehouse.of(spark, target)
    write_reports(warehouse, read_named_tables(spark, source))
    return read_report_counters(warehouse)
