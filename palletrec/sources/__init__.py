"""Readers and writers: declared table schemas, extract layouts, the raw
invoice-text parser and CSV export."""
