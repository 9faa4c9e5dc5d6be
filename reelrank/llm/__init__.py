"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and
any other columns); ``jobs`` applies them to whole tables. A null text counts as
an empty one everywhere.
"""
