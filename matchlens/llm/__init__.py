"""Preparing text corpora for language models: cleaning, deduplication, mixing, formatting and token files.

The operators take and return DataFrames; ``jobs`` applies them to the tables of a folder.
Nothing else in the library depends on this subpackage.
"""
