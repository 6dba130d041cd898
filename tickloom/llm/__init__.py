"""Prepare text for training language models: filter, deduplicate, tokenise and pack it.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They select only the
columns they need, so extra columns never cause name collisions. If an operator has a ``carry`` argument, the
columns listed there are passed through. Empty input produces an empty result.
"""
