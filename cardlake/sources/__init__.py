"""Readers for the bank's feeds: Parquet landing tables, CSV drops, workbooks, JDBC."""
