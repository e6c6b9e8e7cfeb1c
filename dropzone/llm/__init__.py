"""Preparation of text corpora for language-model training.

Deduplication, quality and language models, mixing, packing, sharding,
archiving, licence scanning and exact vector search, each a Spark job over
tables of documents, pages or embeddings. ``queries`` binds the operators to
the tables of a data folder. Nothing outside this package imports it.
"""
