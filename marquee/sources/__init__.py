"""Readers and writers for input tables, fetched pages, backups and updatable tables."""
