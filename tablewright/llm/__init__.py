"""Prepare text corpora for language-model training: filtering, deduplication, scanning, counting and mixing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is
treated as empty, all input rows are returned, other columns pass through, and an output column overwrites an input
column of the same name. Texts are never truncated, so a task needs a few dozen times its longest text's size in memory.
"""
