"""Readers and writers: Parquet tables, CSV exports, JSON documents and exchange files."""
