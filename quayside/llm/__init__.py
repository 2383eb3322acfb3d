"""Text corpus preprocessing for language-model training: filtering, deduplication, scoring and tokenization.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text`, and follows these rules:

- Null text is treated as an empty string, and texts are never truncated.
- Other columns are passed through. A result column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.

Each operator's docstring describes how it handles null and duplicate ids.
"""
