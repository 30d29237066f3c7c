"""Text preprocessing for language model training: filtering, deduplication, tokenisation, packing and sharding.

Nothing else in the library depends on this package. See ``documents`` for how all its operators handle edge-case rows.
"""
