"""Table readers with declared schemas, and writers for published tables."""

from reelrank.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
