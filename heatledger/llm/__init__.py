"""Text preprocessing for LLM training: cleaning, deduplication, search, mixing and packing.

Document operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns,
regardless of their names. Vector operators take ``vec_id`` and ``embedding``. The rest of the
library does not depend on this package.
"""
