"""Batch search over weaknesses for a table of queries."""
