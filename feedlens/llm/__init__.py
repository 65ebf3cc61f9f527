"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and the job
that applies it to a store's ``documents`` or ``embeddings`` table.
"""
