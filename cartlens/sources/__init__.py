"""Readers: Parquet tables with declared schemas and headered CSV files."""
from cartlens.sources.tables import (
    BASKET_LINES_SCHEMA,
    INVOICE_LINES_SCHEMA,
    read_basket_lines,
    read_invoice_lines,
    read_pair_probes,
    read_sequence_probes,
    read_table,
    read_variable_notes,
    table_path,
)

__all__ = [
    "BASKET_LINES_SCHEMA",
    "INVOICE_LINES_SCHEMA",
    "read_basket_lines",
    "read_invoice_lines",
    "read_pair_probes",
    "read_sequence_probes",
    "read_table",
    "read_variable_notes",
    "table_path",
]
