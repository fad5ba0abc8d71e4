"""Operations for preparing text corpora: scoring, deduplication, cleaning, search and packing.

Every operator takes DataFrames and returns one; nothing outside this package imports it.
"""
