"""Typed sources and table sinks."""

from tessera.sources.tables import SCHEMAS, load, load_many, table_path

__all__ = ["SCHEMAS", "load", "load_many", "table_path"]
