"""Recommendation, forecasting and scoring models trained on the ledger.

Models that grow with the data are stored as count tables, built with aggregations and applied with
joins, so they never need to fit in a single process's memory.
"""
