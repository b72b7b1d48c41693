"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns and ignores columns it
does not reference. Null text is treated as empty. Rows with the same id are treated as duplicates of
one document. See each operator's docstring for how it handles duplicate and null ids.
"""
