"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, all operators follow these conventions:

- An operator reads only the columns it specifies, so extra columns may have any name.
- Null text is treated as an empty string. Text is never truncated.
- ``doc_id`` is passed through, so rows with a null or duplicate id each get their own result.
- An empty input produces an empty result with the usual output schema.
"""
