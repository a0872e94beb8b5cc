"""Expected schemas of the source tables and change feeds."""

from __future__ import annotations

from collections.abc import Mapping

# Schemas of the five TPC-H source tables: column name to typical SQL type, in column order.
LINEITEM = {
    "l_orderkey": "bigint",
    "l_partkey": "bigint",
    "l_suppkey": "bigint",
    "l_linenumber": "int",
    "l_quantity": "decimal(18,2)",
    "l_extendedprice": "decimal(18,2)",
    "l_discount": "decimal(18,2)",
    "l_tax": "decimal(18,2)",
    "l_returnflag": "string",
    "l_linestatus": "string",
    "l_shipdate": "date",
    "l_commitdate": "date",
    "l_receiptdate": "date",
    "l_shipinstruct": "string",
    "l_shipmode": "string",
    "l_comment": "string",
}
ORDERS = {
    "o_orderkey": "bigint",
    "o_custkey": "bigint",
    "o_orderstatus": "string",
    "o_totalprice": "decimal(18,2)",
    "o_orderdate": "date",
    "o_orderpriority": "string",
    "o_clerk": "string",
    "o_shippriority": "int",
    "o_comment": "string",
}
SUPPLIER = {
    "s_suppkey": "bigint",
    "s_name": "string",
    "s_address": "string",
    "s_nationkey": "bigint",
    "s_phone": "string",
    "s_acctbal": "decimal(18,2)",
    "s_comment": "string",
}
NATION = {
    "n_nationkey": "bigint",
    "n_name": "string",
    "n_regionkey": "bigint",
    "n_comment": "string",
}
REGION = {"r_regionkey": "bigint", "r_name": "string", "r_comment": "string"}

COLUMNS = {
    "lineitem": LINEITEM,
    "orders": ORDERS,
    "supplier": SUPPLIER,
    "nation": NATION,
    "region": REGION,
}

# CDC metadata columns, which precede the table's own columns in a change feed.
CHANGE_HEADER = {
    "change_id": "bigint",
    "op": "string",
    "changed_at": "timestamp",
    "published_at": "timestamp",
}

# Key columns that identify the changed row, for each table that has a change feed.
FEED_KEYS = {
    "lineitem": ["l_orderkey", "l_linenumber"],
    "orders": ["o_orderkey"],
    "supplier": ["s_suppkey"],
}
# The order key column in each of the two tables that make up an order.
ORDER_KEYS = {"lineitem": "l_orderkey", "orders": "o_orderkey"}


def get_feed_columns(table: str) -> dict[str, str]:
    return {**CHANGE_HEADER, **COLUMNS[table]}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
