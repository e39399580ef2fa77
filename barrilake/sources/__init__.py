"""Readers and writers for archive tables, landed files, zones and stored tables."""
