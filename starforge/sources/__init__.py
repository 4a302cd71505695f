"""Readers for Parquet tables, CSV files, CSV lines and XLSX workbooks."""
