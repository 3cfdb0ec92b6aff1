"""Readers and writers: layout tables, lookups, delimited files, dBase files."""
