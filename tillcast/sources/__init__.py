"""Readers and writers for Parquet tables, CSV uploads and exports, and versioned job output."""
