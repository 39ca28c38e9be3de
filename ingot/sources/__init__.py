"""Reading and writing the warehouse's inputs: landing table, source table, registry, JDBC."""

from ingot.sources.tables import (
    Landing,
    read_feed,
    read_registry,
    read_source,
    table_path,
)

__all__ = ["Landing", "read_feed", "read_registry", "read_source", "table_path"]
