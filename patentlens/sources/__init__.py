"""Table readers and writers."""

from patentlens.sources.tables import (BULK_TABLES, SCHEMAS, predictions, read_optional,
                                       read_table, signals, table_path)

__all__ = ["BULK_TABLES", "SCHEMAS", "predictions", "read_optional", "read_table",
           "signals", "table_path"]
