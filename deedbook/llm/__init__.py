"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column, and returns the same rows with
additional columns. All operators follow these conventions:

- Each input row produces one output row, including duplicates and rows with a null `doc_id`. Empty input produces
  empty output.
- Null text is treated as an empty string. Text is never truncated.
- Other columns pass through unchanged, except that an output column overwrites an input column of the same name.

Nothing else in the library depends on this package.
"""
