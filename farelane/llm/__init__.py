"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that applies it to the shared
tables. Nothing outside this subpackage imports it.
"""
