"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Operators take documents with the columns ``doc_id`` (an integer) and ``text``. Nothing else in the
library imports this package.
"""
