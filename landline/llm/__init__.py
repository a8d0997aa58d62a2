"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with at least ``doc_id`` (bigint) and ``text`` (string), ignores any
other column, and returns one row per document unless its docstring says otherwise. Corpus-wide work
(grouping, joins, sorting) is done by Spark; Python code inside tasks sees Arrow batches only.
"""
