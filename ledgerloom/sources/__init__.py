"""Readers and writers for stored tables, landed responses, dumps, CSV snapshots and databases."""
