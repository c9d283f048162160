"""Operators that prepare text corpora for language-model training.

Every module holds one operator and, where the operator runs as a job of its
own, the thin job function that applies it to a data folder.  Operators take
and return DataFrames and never change their input tables.
"""
