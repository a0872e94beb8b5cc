"""Reference SQL definitions of each job's expected output.

Each package stores its definitions in a ``sql`` directory. They use the DuckDB dialect and query views
named after the source tables. They favor clarity over speed, and the tests validate every job against
them. A definition can include another with ``${name}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")

# Jobs that reuse another SQL definition because they compute the same result in a different way.
_JOB_SQL_ALIASES = {
    "source_table_scan": "bronze_lineitem",
    "materialize_replace": "conform_lineitem",
    "materialize_refresh": "changed_orders",
    "stream_orders_merge": "changed_orders",
    "bronze_lineitem_merge": "changed_lineitem",
    "read_facts": "silver_line_facts",
    "stream_silver_enrich": "silver_line_facts",
    "silver_incremental_refresh": "changed_line_facts",
    "supplier_rollup": "gold_supplier_rollup",
    "stream_gold_upsert": "gold_supplier_rollup",
    "medallion_refresh": "changed_supplier_rollup",
    "gold_incremental_refresh": "changed_supplier_rollup",
}


def load_sql_definition(name: str) -> str:
    """Load the SQL definition of ``name``, expanding includes recursively."""
    path = _find_sql_file(name)
    if path is None:
        raise KeyError(f"{name} has no SQL definition.")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"\n{load_sql_definition(match[1])}\n",
        path.read_text(encoding="utf-8").strip(),
    )


def get_job_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job with default options, or None if it has none (estimates and models)."""
    definition_name = _JOB_SQL_ALIASES.get(job_name, job_name)
    return (
        load_sql_definition(definition_name)
        if _find_sql_file(definition_name)
        else None
    )


def _find_sql_file(name: str) -> Path | None:
    return next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
