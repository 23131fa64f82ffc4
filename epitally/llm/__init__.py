"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with `doc_id` and `text` and define their own output schemas, so other
input columns are ignored regardless of name. Null text is treated as an empty string. Nothing else
in the library depends on this package.
"""
