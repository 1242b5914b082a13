"""Preparation of text corpora for language models: language identification,
near-duplicate groups, quality scores, surrogates for personal data, source
mixing, token encoding and counting, chat formatting and vector search.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of Parquet tables.
"""
