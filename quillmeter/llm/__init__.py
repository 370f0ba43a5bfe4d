"""Text preprocessing for LLM training: archive handling, cleaning, tokenization and batching.

Operators read the `doc_id` and `text` columns and ignore all others, regardless of name. Ids may be
null or duplicated; each row is treated as a separate document. Operators that filter or transform
documents preserve their input columns.
"""
