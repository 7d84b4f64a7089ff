"""Operators that turn a crawl into training data: filters, deduplication, decontamination and tokenization.

Nothing else in the library imports this package. ``queries`` applies each operator to a directory of tables.
"""
