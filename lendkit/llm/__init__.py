"""Corpus preparation for language model training: filtering, deduplication and token files.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless an operator states otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row gets its own result, including duplicate rows and rows with a null ``doc_id``;
- other columns pass through unchanged, unless overwritten by an output column of the same name;
- empty input produces empty output.
"""
