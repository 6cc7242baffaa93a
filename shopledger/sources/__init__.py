"""Typed reads of the shop tables and the parsing of raw feeds."""

from shopledger.sources.tables import TableStore, dedupe_deliveries, read_table

__all__ = ["TableStore", "dedupe_deliveries", "read_table"]
