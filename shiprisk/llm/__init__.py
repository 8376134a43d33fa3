"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a DataFrame of documents or pages; ``jobs``
applies them to the corpus tables of a folder.
"""
