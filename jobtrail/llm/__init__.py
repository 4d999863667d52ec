"""Preparation of language-model training data: Spark jobs over tables of documents.

Each module holds one operator, usable on any DataFrame of documents, and the
ready-made query that runs it over the tables of a folder. Nothing outside this
subpackage imports it.
"""
