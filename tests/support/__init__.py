"""Test helpers for building small ledgers and comparing results."""
