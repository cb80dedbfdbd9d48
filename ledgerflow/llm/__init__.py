"""Preparing text corpora for language-model training.

Operators over a table of documents (``doc_id``, ``text``, ...): duplicate
removal, filtering, labelling, mixing, sharding and tokenising.  Each module
holds one operator; :mod:`ledgerflow.llm.jobs` applies them to a folder of
tables.  Nothing else in the library imports this package.
"""
