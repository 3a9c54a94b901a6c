"""Operators for preparing text corpora to train language models on.

Each module holds one operator over DataFrames of documents, pages or embeddings;
:mod:`climaspark.llm.queries` applies them to a folder of tables. Nothing else in the
library depends on this package.
"""
