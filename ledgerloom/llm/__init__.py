"""Prepare a text corpus for training: filtering, deduplication, decontamination and tokenisation.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they all handle edge
cases the same way:

- null text is treated as an empty string, and text is never truncated;
- empty input produces empty output;
- repeated rows get identical results and are not treated as duplicates of each other;
- other columns pass through, but are overwritten if their name matches an output column.
"""
