"""Supplier revenue and delivery analytics on Apache Spark. See ``shipledger.jobs`` for the available jobs."""

from shipledger.session import build_session
from shipledger.sources.tables import Source
from shipledger.sources.warehouse import Warehouse

__all__ = ["Source", "Warehouse", "build_session"]
