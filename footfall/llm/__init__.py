"""Text preprocessing for language model training: scoring, cleaning, deduplication and packing.

Operators take a DataFrame with ``doc_id`` (bigint) and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row produces a result, so duplicate rows are preserved and empty input gives empty output;
- an input column with the same name as an output column is overwritten, and all others are unchanged.
"""
