"""Operators that prepare text corpora for training language models.

Each module holds one operator and the query that applies it to a whole table. Tables
are read from a data folder as ``<table>.parquet``; ``documents`` holds ``doc_id``,
``text``, ``lang``, ``source`` and ``n_chars``.
"""
