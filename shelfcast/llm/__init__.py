"""Operators that turn web pages and documents into training data for language models.

A *documents* table has at least ``doc_id`` (bigint) and ``text`` columns; a *pages* table has ``url`` and ``html``.
The rest of the library does not depend on this package.
"""
