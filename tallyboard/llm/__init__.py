"""Operators that prepare text for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Operators select only
the columns they need, so extra columns are ignored regardless of name; filters pass them through
unchanged. Null text is treated as an empty string, and empty input produces an empty result.
"""
