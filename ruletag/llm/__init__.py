"""Preparing text corpora for language-model training.

Every module holds one operator on a documents table (``doc_id``, ``text``
and further columns).  ``queries`` applies each to the tables of a folder.
"""
