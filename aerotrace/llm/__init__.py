"""Preparation of text and vector corpora for training language models.

Every operator takes DataFrames shaped like ``documents`` (doc_id, text,
lang, source, n_chars) or ``embeddings`` (vec_id, embedding, label) and
returns a DataFrame. ``jobs`` applies each of them to a folder of tables.
"""
