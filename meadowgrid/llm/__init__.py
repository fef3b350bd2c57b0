"""Operators that prepare text and embeddings for training language models.

The rest of the library does not import this package. Operators read only the columns they specify, so
extra columns have no effect. When input columns are passed through, an output column overwrites any
input column with the same name.
"""
