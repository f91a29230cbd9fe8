"""Operators for building training corpora from documents and conversations.

Each module holds one operator: language identification, a token store,
benchmark decontamination, quality scoring, language-model scoring, token
counts, chat formatting, sequence packing, document fingerprints,
near-duplicate detection, shared conversation prefixes, periodic runs and
passages that documents share.  ``queries`` applies them to the corpus tables.
"""
