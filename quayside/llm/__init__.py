"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents; ``quayside.llm.jobs`` runs
them with production parameters over the ``documents`` table of a folder.
"""
