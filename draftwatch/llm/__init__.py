"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators follow these rules:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Null and duplicate ``doc_id`` values are preserved, and each duplicate row gets its own result.
- Empty input produces an empty result with the usual schema.
- Operators that compute metrics return their own columns and ignore extra input columns,
  regardless of name. Operators that filter or rewrite return exactly the input columns.

Nothing else in the library depends on this package.
"""
