"""Builders for test source tables. All names, addresses, phone numbers and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shipledger.sources.schemas import COLUMNS, FEED_KEYS, LINEITEM, get_feed_columns

Rows = list[dict]

SCHEMAS = {
    **{f"raw_{table}": columns for table, columns in COLUMNS.items()},
    **{f"{table}_changes": get_feed_columns(table) for table in FEED_KEYS},
    "lineitem_files": {
        "record_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
}
FEED_START = datetime(2025, 1, 14, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp": pa.timestamp("us", "UTC"),
}
_STRING_PARSERS = {"date": date.fromisoformat, "decimal(18,2)": Decimal}


def write_rows(path: Path, table: str, rows: Rows) -> None:
    """Write rows to a Parquet file. Missing columns are null; dates and decimals may be passed as strings."""

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type in _STRING_PARSERS:
            values = [
                None if value is None else _STRING_PARSERS[data_type](str(value))
                for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                name: build_column(name, data_type)
                for name, data_type in SCHEMAS[table].items()
            }
        ),
        path,
    )


def write_tables(source_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all source tables and return the directory path. Tables not provided are written empty."""
    for table in SCHEMAS:
        if not (source_dir / f"{table}.parquet").is_dir():
            write_rows(source_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(source_dir)


def read_rows(source_dir: str, table: str) -> Rows:
    return pq.read_table(Path(source_dir) / f"{table}.parquet").to_pylist()


def make_records(columns: str, *rows: tuple) -> Rows:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def change(
    change_id: int, op: str, offset_minutes: float, *, lag_minutes: float = 0, **values
) -> dict:
    """Build a CDC record for a change that occurred ``offset_minutes`` after ``FEED_START``."""
    changed_at = FEED_START + timedelta(minutes=offset_minutes)
    published_at = changed_at + timedelta(minutes=lag_minutes)
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "published_at": published_at,
        **values,
    }


def make_small_tables() -> dict[str, Rows]:
    """Build a dataset small enough to verify by hand. Four of the eight lines reach silver; order 3 arrives via CDC."""
    lines = make_records(
        "l_orderkey l_linenumber l_suppkey l_quantity l_extendedprice l_discount l_tax "
        "l_shipdate l_commitdate l_receiptdate",
        (1, 1, 100, 10, 100, "0.10", "0.02", "2024-01-10", "2024-01-15", "2024-01-12"),
        (1, 2, 100, 5, 200, "0.05", "0.04", "2024-01-10", "2024-01-15", "2024-01-20"),
        (2, 1, 100, 1, 50, 0, 0, "2024-02-01", "2024-02-05", "2024-02-05"),
        (2, 2, 100, 2, 80, None, "0.08", None, "2024-02-05", None),
        (3, 1, 100, 4, 40, 0, 0, "2024-02-27", "2024-02-28", "2024-03-01"),
        (1, 3, 101, 1, 10, 0, 0, "2024-03-01", "2024-03-05", "2024-03-04"),
        (1, 4, 999, -1, 10, 5, 0, "2024-03-01", "2024-03-05", "2024-03-04"),
        (None, 1, 100, 1, 10, 0, 0, "2024-03-01", "2024-03-05", "2024-03-04"),
    )
    return {
        "raw_lineitem": lines,
        "raw_orders": make_records(
            "o_orderkey o_custkey o_orderdate",
            (1, 7, "2024-01-02"),
            (2, 8, "2024-01-25"),
        ),
        "raw_supplier": make_records(
            "s_suppkey s_name s_nationkey",
            (100, "Ash", 10),
            (101, "Elm", 11),
            (102, "Oak", 99),
        ),
        "raw_nation": make_records(
            "n_nationkey n_name n_regionkey", (10, "Northland", 1), (11, "Southland", 9)
        ),
        "raw_region": make_records("r_regionkey r_name", (1, "Coast")),
        "lineitem_changes": [
            change(2, "U", 20, **{**lines[0], "l_extendedprice": 300}),
            change(
                1, "U", 10, lag_minutes=9_000, **{**lines[0], "l_extendedprice": 999}
            ),
            change(3, "D", 30, l_orderkey=2, l_linenumber=1),
        ],
        "orders_changes": [
            change(1, "I", 5, o_orderkey=3, o_custkey=9, o_orderdate="2024-02-20")
        ],
        "supplier_changes": [
            change(1, "U", 15, s_suppkey=101, s_name="Elm", s_nationkey=10)
        ],
    }


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate random low-cardinality tables with nulls, duplicate rows, duplicate keys, ties and hot keys."""
    rng = random.Random(seed)
    texts = [
        "",
        " ",
        "plain",
        "Plain",
        " padded ",
        "two\nlines",
        "\u00e9",
        "e\u0301",
        "\uff5e",
        "\U0001f69a",
        "NULL",
    ]
    amounts = ["0", "-3.50", "1", "1", "2.25", "10", "10", "99.99", "123456789012.34"]
    rates = ["0", "0.01", "0.05", "0.10", "0.10", "1", "5", "-0.02"]

    def pick_or_null(values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def skewed_key(hot_key: int, other_keys: range):
        return (
            hot_key
            if rng.random() < 0.35
            else pick_or_null([*other_keys, 2**40, -(2**62)])
        )

    def random_date(start: date, day_offsets: range):
        if rng.random() < 0.02:
            return rng.choice([date(2019, 1, 1), date(2031, 12, 31)])
        return pick_or_null([start + timedelta(days) for days in day_offsets])

    def make_lineitem() -> dict:
        start = rng.choice(
            [
                date(2023, 12, 28),
                date(2024, 2, 26),
                date(2024, 9, 28),
                date(2024, 12, 27),
            ]
        )
        values = [
            skewed_key(5, range(-2, 40)),
            skewed_key(1, range(6)),
            skewed_key(3, range(-2, 70, 3)),
            pick_or_null(range(1, 6)),
        ]
        values += [
            pick_or_null(amounts),
            pick_or_null(amounts),
            pick_or_null(rates),
            pick_or_null(rates),
            pick_or_null("NARr"),
            pick_or_null("OF"),
        ]
        values += [
            random_date(start, range(6)),
            random_date(start, range(2, 8)),
            random_date(start, range(1, 14)),
            pick_or_null(texts),
        ]
        return dict(
            zip(
                LINEITEM,
                [
                    *values,
                    pick_or_null(["AIR", " air", "Air ", "SEA", "", "\tSEA"]),
                    pick_or_null(texts),
                ],
            )
        )

    def make_order() -> dict:
        order_date = random_date(
            rng.choice([date(2023, 12, 25), date(2024, 9, 25)]), range(6)
        )
        values = [
            pick_or_null([*range(-2, 36), 2**40]),
            skewed_key(4, range(8)),
            pick_or_null("OPF"),
            pick_or_null(amounts),
            order_date,
        ]
        values += [
            pick_or_null(["1-CRITICAL", "1-critical ", " "]),
            pick_or_null(texts),
            pick_or_null([0, 1]),
            pick_or_null(texts),
        ]
        return dict(zip(COLUMNS["orders"], values))

    def make_supplier() -> dict:
        street = rng.randrange(150)
        number = rng.randrange(150)
        address = pick_or_null(
            [
                f"{street} Mill Row",
                f" {street}  MILL row ",
                f"{street} É",
                f"{street} é",
                "  ",
            ]
        )
        phone = pick_or_null([f"+999-{number}", f"(999) {number}", "n/a"])
        values = [
            pick_or_null([*range(-2, 64, 3), 2**40]),
            pick_or_null(texts),
            address,
            skewed_key(1, range(7)),
            phone,
        ]
        return dict(
            zip(
                COLUMNS["supplier"],
                [*values, pick_or_null(amounts), pick_or_null(texts)],
            )
        )

    def add_duplicates(rows: Rows) -> Rows:
        rows = [
            *rows,
            *rng.sample(rows, len(rows) // 10),
            *[rows[-1]] * (len(rows) // 8),
        ]
        return rng.sample(rows, len(rows))

    def make_change_feed(table: str, row_factory, count: int) -> Rows:
        changes = []
        for change_id in rng.sample(range(-5, 3 * count), count):
            op, row, offset_minutes = (
                rng.choice("IIUUD"),
                row_factory(),
                30 * rng.choice([*range(8), *range(0, 200, 9)]),
            )
            row |= {name: 5 for name in FEED_KEYS[table] if row[name] is None}
            if table == "lineitem" and rng.random() < 0.6:
                change_date = (FEED_START + timedelta(minutes=offset_minutes)).date()
                row |= {
                    "l_receiptdate": change_date,
                    "l_commitdate": random_date(change_date, range(-2, 2)),
                }
            values = (
                {name: row[name] for name in FEED_KEYS[table]} if op == "D" else row
            )
            changes.append(
                change(
                    change_id,
                    op,
                    offset_minutes,
                    lag_minutes=rng.choice([0, 60, 60.001, 5_000]),
                    **values,
                )
            )
        return add_duplicates(changes)

    def make_text_line() -> str:
        fields = [
            "" if value is None else str(value) for value in make_lineitem().values()
        ]
        edge_values = [
            "1e3",
            "+1",
            " 7 ",
            "1.005",
            "-1.005",
            "1.",
            ".5",
            "9" * 17,
            "2024-02-30",
            "2024-2-3",
            "a|b",
            "7\n",
        ]
        if rng.random() < 0.6:
            fields[rng.randrange(len(fields))] = rng.choice(edge_values)
        return "|".join(fields)

    hot_supplier = make_supplier() | {"s_suppkey": 3, "s_nationkey": 1}
    file_lines = [
        *(make_text_line() for _ in range(150)),
        "",
        "|".join(LINEITEM),
        "|" * 15,
    ]
    return {
        "raw_lineitem": add_duplicates([make_lineitem() for _ in range(500)]),
        "raw_orders": add_duplicates(
            [make_order() | {"o_orderkey": 5}, *(make_order() for _ in range(50))]
        ),
        "raw_supplier": add_duplicates(
            [hot_supplier, *(make_supplier() for _ in range(40))]
        ),
        "raw_nation": make_records(
            "n_nationkey n_name n_regionkey",
            *[
                (0, "A", 0),
                (1, "B", 0),
                (1, "C", 1),
                (2, None, 1),
                (3, "D", None),
                (4, "E", 9),
                (None, "F", 0),
            ],
        ),
        "raw_region": make_records(
            "r_regionkey r_name", (0, "X"), (1, "Y"), (1, "Y"), (2, "Z"), (None, "W")
        ),
        "lineitem_changes": make_change_feed("lineitem", make_lineitem, 160),
        "orders_changes": make_change_feed("orders", make_order, 30),
        "supplier_changes": make_change_feed("supplier", make_supplier, 20),
        "lineitem_files": make_records(
            "record_id file_name line_text",
            *((n, f"lines_{n % 3}.txt", text) for n, text in enumerate(file_lines)),
        ),
    }
