"""Structured Streaming form of the curated daily totals."""
