"""Operators that prepare text corpora for training language models.

Unless documented otherwise, they take DataFrames with an integer ``doc_id`` and a ``text`` column,
and read only the columns they document. The rest of the library does not depend on this package.
"""
