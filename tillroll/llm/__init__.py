"""Preparation of text corpora for language-model training.

Each module holds one operator with its own DataFrame interface and, beside it,
the small report that applies the operator to the tables of a folder.
``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
