"""Preparing text for language-model training: cleaning, filtering, near-duplicate removal and packing.

Each module holds one operator that takes DataFrames and column names. `queries.py` applies the
operators to the `documents`, `pages`, `labels` and `benchmark` tables of a folder.
"""
