"""Corpus preparation for language-model training: archives, filtering, deduplication, tokenization and packing.

The rest of the library does not depend on this subpackage.
"""
