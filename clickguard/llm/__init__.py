"""Preparation of text corpora for training language models.

Operators work on a ``documents`` table (``doc_id``, ``text`` and any other
columns), an ``embeddings`` table or a ``conversations`` table. Each module
holds one operator with a general interface; ``queries`` applies them to a
folder of tables. Nothing outside this package imports it.
"""
