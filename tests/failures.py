"""Fault injection helpers that fail a job between write and publish, or when it reads unexpected partitions."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shipledger import Warehouse


class SimulatedOutage(Exception):
    pass


@contextmanager
def failing(
    warehouse: Warehouse, dataset: str, *, on_write: int = 1
) -> Iterator[Warehouse]:
    """Yield the warehouse set to fail write number ``on_write`` to ``dataset``. The block must raise that failure."""
    written_datasets = []

    def inject_failure(name, _df):
        written_datasets.append(name)
        if name == dataset and written_datasets.count(name) == on_write:
            raise SimulatedOutage("planned outage")

    with pytest.raises(
        (SimulatedOutage, StreamingQueryException), match="planned outage"
    ):
        yield warehouse.audited(inject_failure)


@contextmanager
def confined_to(warehouse: Warehouse, partitions: Collection[str]) -> Iterator[None]:
    """Temporarily corrupt all partitions except ``partitions``, and assert that the corrupted ones gain no files."""

    def list_excluded_files() -> list[Path]:
        files = Path(warehouse.root.removeprefix("file:")).rglob("*=*/*.parquet")
        return [path for path in files if path.parent.name not in partitions]

    original_contents = {path: path.read_bytes() for path in list_excluded_files()}
    assert original_contents
    for path, content in original_contents.items():
        # Corrupt the row data but keep the Parquet footer, which the catalog reads to resolve a view's schema.
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        path.write_bytes(footer.rjust(len(content), b"\xff"))
        path.with_name(f".{path.name}.crc").unlink()
    yield
    assert set(list_excluded_files()) == original_contents.keys()
    for path, content in original_contents.items():
        path.write_bytes(content)
