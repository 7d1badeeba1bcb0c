"""Keyed Parquet and database tables, load methods and the audit trail."""
