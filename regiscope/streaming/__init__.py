"""Incremental jobs that load register files as they land."""
