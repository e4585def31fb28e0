"""Readers for stored tables, landed workbooks, landed CSV files and lookups."""
