"""Operators that prepare a text corpus for training language models.

They take ``documents`` DataFrames with ``doc_id`` and ``text`` columns and follow these rules:

- Null text is treated as an empty string, and input text is never truncated.
- Operators that add columns preserve all rows and overwrite input columns of the same name.
- Operators that report on documents ignore other columns. Rows with the same ``doc_id`` and
  ``text`` count as one document; all other rows are distinct documents, even if their ids are
  equal or null.
- An empty input produces an empty result with the usual schema.
"""
