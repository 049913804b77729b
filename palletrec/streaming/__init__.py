"""Structured Streaming over arriving invoice files."""
