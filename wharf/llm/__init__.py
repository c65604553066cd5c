"""Preparation of language-model training text: deduplication, quality, safety, tokens, packing.

Each module holds one operator with a general interface over DataFrames, and a ``..._job`` function
that reads ``documents`` (or ``pages``) from a folder of Parquet tables and returns its result.
"""
