"""Operators that turn a text corpus into training data for language models.

Operators read `doc_id` and `text`, `page_id` and `html`, or `vec_id` and `embedding`, and share these rules:

- Rows with a null id are excluded.
- Null text is treated as empty, and texts are processed in full without truncation.
- Other columns are ignored regardless of name; functions that return documents pass them through.
- Empty input produces an empty result with the usual output schema.

Each operator documents how it handles ties and duplicate rows. Nothing outside this package depends on it.
"""
