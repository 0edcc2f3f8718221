"""Reading raw tables and replacing result tables."""

from subscriber_analytics.sources.tables import RawTables, TableStore, read_raw

__all__ = ["RawTables", "TableStore", "read_raw"]
