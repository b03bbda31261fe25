"""Operators for preparing training text: identification, filtering, deduplication, encoding.

Every operator takes a table with ``doc_id`` and ``text`` (other columns may be there and are never
looked at unless a docstring says so) and reads whole texts.  A null text counts as an empty one.
``jobs`` holds one function per job over a folder of tables.
"""
