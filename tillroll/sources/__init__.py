"""Readers for the landed feed, uploaded CSV files and the run ledger."""
