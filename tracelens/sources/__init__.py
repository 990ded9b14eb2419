"""Reading and writing trace data: typed scans, catalog, ingest, validation
and the keyed result store."""

from tracelens.sources.tables import Trace, read_table, table_path
from tracelens.sources.result_store import ResultStore, ShapeMismatch, default_store

__all__ = ["Trace", "read_table", "table_path", "ResultStore", "ShapeMismatch", "default_store"]
