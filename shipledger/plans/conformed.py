"""Conform source columns to business names and fixed types, and derive line-level measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shipledger.functions.measures import (
    delay_days,
    late_flag,
    net_revenue,
    on_time_flag,
)
from shipledger.operators.frames import ConformSpec, conform
from shipledger.sources.tables import SourceLike, Tables, read_table

# Per table: business column name -> (source column, target type).
CONFORM_SPECS: dict[str, ConformSpec] = {
    "lineitem": {
        "order_key": ("l_orderkey", "bigint"),
        "supplier_key": ("l_suppkey", "bigint"),
        "ship_date": ("l_shipdate", "date"),
        "commit_date": ("l_commitdate", "date"),
        "receipt_date": ("l_receiptdate", "date"),
        "quantity": ("l_quantity", "decimal(18,2)"),
        "extended_price": ("l_extendedprice", "decimal(18,2)"),
        "discount_rate": ("l_discount", "decimal(10,6)"),
        "tax_rate": ("l_tax", "decimal(10,6)"),
        "return_flag": ("l_returnflag", "string"),
        "line_status": ("l_linestatus", "string"),
        "ship_instruct": ("l_shipinstruct", "string"),
        "ship_mode": ("l_shipmode", "string"),
    },
    "orders": {
        "order_key": ("o_orderkey", "bigint"),
        "customer_key": ("o_custkey", "bigint"),
        "order_status": ("o_orderstatus", "string"),
        "order_total_price": ("o_totalprice", "decimal(18,2)"),
        "order_date": ("o_orderdate", "date"),
        "order_priority": ("o_orderpriority", "string"),
        "clerk": ("o_clerk", "string"),
        "ship_priority": ("o_shippriority", "int"),
    },
    "supplier": {
        "supplier_key": ("s_suppkey", "bigint"),
        "supplier_name": ("s_name", "string"),
        "nation_key": ("s_nationkey", "bigint"),
        "supplier_phone": ("s_phone", "string"),
        "supplier_account_balance": ("s_acctbal", "decimal(18,2)"),
    },
    "nation": {
        "nation_key": ("n_nationkey", "bigint"),
        "nation_name": ("n_name", "string"),
        "region_key": ("n_regionkey", "bigint"),
    },
    "region": {
        "region_key": ("r_regionkey", "bigint"),
        "region_name": ("r_name", "string"),
    },
}

_SHIPMENT_KEYS = ("order_key", "supplier_key", "ship_date")
_DELIVERY_DATES = ("receipt_date", "commit_date")


def conformed(table: str, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return conform(rows, CONFORM_SPECS[table], keep)


def conform_tables(tables: Tables) -> Tables:
    return Tables(*map(conformed, Tables._fields, tables))


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Rename the price and rate columns of conformed order lines, and add net revenue and delivery measures."""
    column_renames = {
        "extended_price": "gross_revenue",
        "discount_rate": "discount",
        "tax_rate": "tax",
    }
    return lines.withColumnsRenamed(column_renames).withColumns(
        {
            "net_revenue": net_revenue("gross_revenue", "discount"),
            "on_time_flag": on_time_flag(*_DELIVERY_DATES),
            "late_flag": late_flag(*_DELIVERY_DATES),
            "ship_delay_days": delay_days(*_DELIVERY_DATES, clamp=True),
        }
    )


def conform_lineitem(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Conform order lines to their business column names and types."""
    return conformed("lineitem", read_table(spark, source, "lineitem"))


def conform_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Conform orders to their business column names and types."""
    return conformed("orders", read_table(spark, source, "orders"))


def conform_supplier(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Conform suppliers, including the phone and account balance columns omitted from the fact table."""
    return conformed("supplier", read_table(spark, source, "supplier"))


def line_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute gross and net revenue for every order line, including lines excluded from silver."""
    return with_line_measures(conform_lineitem(spark, source)).select(
        *_SHIPMENT_KEYS, "gross_revenue", "net_revenue"
    )


def delivery_flags(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Flag each order line as on time or late, or as neither if a date is missing."""
    lines = with_line_measures(conform_lineitem(spark, source))
    return lines.select(*_SHIPMENT_KEYS, *_DELIVERY_DATES, "on_time_flag", "late_flag")


def delay_clamped(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each order line's delay in days, using 0 if it is early or a date is missing."""
    return with_line_measures(conform_lineitem(spark, source)).select(
        *_SHIPMENT_KEYS, *_DELIVERY_DATES, "ship_delay_days"
    )


def delay_signed(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute days from commit date to receipt date per order line: negative if early, null if a date is missing."""
    signed_delay = delay_days(*_DELIVERY_DATES).alias("ship_delay_days")
    return conform_lineitem(spark, source).select(
        *_SHIPMENT_KEYS, *_DELIVERY_DATES, signed_delay
    )
