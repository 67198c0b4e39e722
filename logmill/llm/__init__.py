"""Operators that prepare text corpora for training language models.

Each module holds one operator and states its method, its parameters and what
it returns for odd rows.  ``logmill.llm.queries`` applies them to a folder of
Parquet tables.
"""
