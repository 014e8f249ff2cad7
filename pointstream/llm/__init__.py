"""Operators that prepare a text corpus for language-model training.

Document operators read ``doc_id`` (an integer) and ``text``. Both may be null or non-unique: rows
that match on both are duplicates of the same document, and null ids sort last.
Operators that add columns preserve all input columns, except that an output column overwrites an
input column of the same name.
"""
