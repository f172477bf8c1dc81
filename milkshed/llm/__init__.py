"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Documents are rows with ``doc_id`` and ``text``
columns. Operators select only the columns they need, so extra columns never cause name collisions.
"""
