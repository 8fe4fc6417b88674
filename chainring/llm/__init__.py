"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Document transformations take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise,
they follow these conventions:

- Null text is treated as empty, invalid UTF-8 bytes are replaced with U+FFFD, and text is never truncated.
- Each input row produces one output row, so empty input produces an empty result with the full schema.
- Rows with the same ``doc_id`` and ``text`` count as one document and get the same result. A null ``doc_id`` is
  a valid id and sorts first. Different texts with the same id are ordered by their hash.
- Other columns pass through unchanged, including nulls. Output columns overwrite input columns of the same name.
"""
