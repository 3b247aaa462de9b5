"""Declared schemas, file readers and the typed raw tables."""

from orderlens.sources.raw import (
    RawTables,
    load_raw_tables,
    order_lines,
    parse_iso_date,
    read_table,
    type_customers,
    type_order_lines,
    type_products,
)

__all__ = [
    "RawTables",
    "load_raw_tables",
    "order_lines",
    "parse_iso_date",
    "read_table",
    "type_customers",
    "type_order_lines",
    "type_products",
]
