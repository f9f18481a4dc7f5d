"""Scans and sinks: Parquet tables, workbook cell grids, stored catalog pages, layer writers."""
