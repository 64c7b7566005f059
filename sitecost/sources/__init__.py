"""Ledger sources: declared schemas, lazy table loading and ingestion."""

from sitecost.sources.schemas import CK, IK, KEY_COLUMNS, SCHEMAS, TABLE_NAMES
from sitecost.sources.tables import Tables, conform, read_table, table_path

__all__ = ["CK", "IK", "KEY_COLUMNS", "SCHEMAS", "TABLE_NAMES", "Tables", "conform", "read_table", "table_path"]
