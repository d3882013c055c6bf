"""Declared schemas, loaders and the source validation job."""

from lapsekit.sources.tables import SCHEMAS, TABLE_NAMES, Tables, load_tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "load_tables", "read_table"]
