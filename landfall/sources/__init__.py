"""Readers: raw parquet tables, code-list lines, delimited files, update feeds."""
