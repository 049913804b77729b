"""Preparation of text for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents (or conversations, vectors) and
returns a DataFrame; nothing else in the library imports this package.
"""
