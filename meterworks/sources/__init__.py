"""Readers for tables, CSV exports and streams. Paths may be any Hadoop-compatible URI."""
