"""Corpus preparation for language model training: filtering, deduplication, search, tokenization and packing.

Documents have ``doc_id`` and ``text`` columns; vectors have ``vec_id`` and ``embedding`` columns. ``queries``
applies each operator to the tables in a directory. The rest of the library does not depend on this package.
"""
