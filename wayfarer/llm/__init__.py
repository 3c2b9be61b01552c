"""Corpus preparation for training language models: filtering, deduplication, scoring, mixing and archiving.

Every operator takes DataFrames and returns DataFrames. ``queries`` applies
them to the tables of a data folder.
"""
