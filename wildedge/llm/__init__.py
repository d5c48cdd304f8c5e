"""Preparation of text corpora for language-model training.

Each module holds one operation over DataFrames: mixing sources, nearest
neighbours, token counts, near-duplicates, web archives, language, threaded
conversations, quality, licences, packing, shared prefixes of conversations,
spelling variants and page addresses. ``jobs`` applies them to a folder
of Parquet tables.
"""
