"""Text preprocessing for language model training: filtering, deduplication, redaction, scoring and packing.

Every operator processes full texts, treats null text as empty and ignores extra columns regardless of name. Rows
with a null ID are dropped, and documents are deduplicated by ID, keeping the one whose text sorts last.

Nothing else in cartcast depends on this package.
"""
