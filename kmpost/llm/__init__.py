"""Preparation of text corpora and vectors for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the tables of a folder.
"""
