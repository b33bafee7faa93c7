"""Preparation of text for language-model training, as Spark jobs.

Each module holds one operation (filtering, deduplication, personal data,
tokens, packing, search). ``queries`` applies them to the tables of a data
folder. Nothing outside this subpackage depends on it.
"""
