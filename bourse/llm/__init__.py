"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (doc_id, text, ...)
or pages (page_id, url, ...); ``jobs`` applies them to the tables of a lake.
Nothing else in the library imports this package.
"""
