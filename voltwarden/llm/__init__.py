"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless an operator documents
otherwise, null text is treated as empty, a null `doc_id` is passed through, each duplicate row gets
its own result, an empty corpus produces an empty result, and extra columns are ignored.

Nothing else in the library depends on this package.
"""
