"""Corpus preparation for language model training: filtering, deduplication, tokenization and web archives.

Nothing else in the library depends on this package. Its operators take DataFrames and read only
the columns they specify, so extra columns never affect them, regardless of their names.
"""
