"""Corpus preparation for language model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise:

- null text is treated as empty, and long texts are never truncated,
- duplicate rows and rows with a null or duplicate `doc_id` are processed as regular documents,
- empty input produces an empty result with the usual schema, and
- added columns overwrite input columns with the same names.
"""
