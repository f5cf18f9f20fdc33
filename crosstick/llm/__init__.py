"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators read no
other columns, so extra columns can have any name. Reports define their own schema; filters preserve
the input schema. Nothing else in the library depends on this package.
"""
