"""Readers for tables, streams and capture database files."""
