"""Structured Streaming over a landing folder of CSV files."""
