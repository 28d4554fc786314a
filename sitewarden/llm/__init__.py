"""Operators that turn a raw text corpus into training data for language models.

Input documents are rows with an integer ``doc_id`` and a string ``text``. Nothing else
in the library depends on this subpackage.
"""
