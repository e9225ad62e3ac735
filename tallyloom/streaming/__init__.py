"""Structured Streaming jobs over a ledger delivered as arriving files."""
