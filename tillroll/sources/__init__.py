"""Table schemas, loading and ingest jobs."""

from tillroll.sources.schemas import SCHEMAS, TABLE_NAMES
from tillroll.sources.tables import Tables, read_table, load_tables

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "read_table", "load_tables"]
