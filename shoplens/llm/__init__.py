"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames: near-duplicate groups, benchmark
leaks, chat rendering, quality rules, language and quality models, tokenizers,
and scans for licences and secrets.  ``queries`` binds them to the tables
``documents``, ``benchmark``, ``labels`` and ``conversations``.
"""
