"""Text corpus preparation for training: extraction, filtering, deduplication, auditing and tokenization.

Nothing else in the library depends on this package. It requires the ``llm`` extra.
"""
