"""Training-data operators: filters, deduplication, tokenizing and archives for text corpora.

Each module holds one operator with a general interface and, below it, the
query that applies it to a folder of tables (``documents``, ``pages``,
``benchmark``). Nothing outside this subpackage imports it.
"""
