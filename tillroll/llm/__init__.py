"""Operators that prepare a text corpus for training language models.

Operators read ``doc_id`` and ``text`` unless documented otherwise. Reporting operators ignore all
other columns, while those that filter or repeat documents pass all columns through unchanged. In
both cases, extra input columns cannot collide with the column names an operator uses.

Nothing else in the library depends on this package.
"""
