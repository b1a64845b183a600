"""Readers for the raw order export and the rule tables, and the table store."""

from tokolytics.sources.exports import (
    EXPORT_HEADERS,
    RAW_COLUMNS,
    RuleTables,
    raw_schema,
    read_order_exports,
    read_rule_tables,
)
from tokolytics.sources.tables import TableStore

__all__ = [
    "EXPORT_HEADERS",
    "RAW_COLUMNS",
    "RuleTables",
    "TableStore",
    "raw_schema",
    "read_order_exports",
    "read_rule_tables",
]
