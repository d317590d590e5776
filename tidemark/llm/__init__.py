"""Operators for preparing text corpora and embeddings for model training.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to stored tables.
"""
