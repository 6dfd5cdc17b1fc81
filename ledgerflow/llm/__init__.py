"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; every operator
reads whole texts, ignores other columns and treats a null text as empty.
"""
