"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and sharding.

Each operator takes a DataFrame of documents with the columns ``doc_id`` and ``text`` (some also read ``lang`` or
``source``). ``jobs`` applies them to a data directory. Nothing else in the library depends on this package.
"""
