"""Operators that turn a text corpus into training data for language models.

They score, sanitise, deduplicate, decontaminate, mix and tokenize documents. Each module defines
one operator or data structure, and `jobs` applies them to a directory of tables. Nothing else in
the library depends on this package.
"""
