"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate and pack it.

The operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Every row is a document, even if its id is null or duplicated. Repeated rows are treated as duplicates.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- When choosing which document to keep, ties are broken by the smallest id, with nulls last.
- Extra columns are ignored, regardless of their names. Filtering operators pass them through unchanged.
- Empty input produces an empty result with the usual schema.

``queries`` applies each operator to a directory of tables. Nothing else in the library imports this package.
"""
