"""Operators that prepare a text corpus for training language models.

Input documents need a bigint `doc_id` and a string `text`. Operators that return documents pass all other
columns through, overwriting only those that share a name with an output column. Texts are never split,
so each task needs enough memory for a few megabytes of text or for its longest document.
"""
