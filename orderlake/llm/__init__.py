"""Preparing text corpora for language-model training: cleaning, deduplication, formatting, packing and scoring.

Operators take and return DataFrames. Column names are parameters where a
caller's tables may differ, and further columns of a table, whatever their
names, pass through or are ignored as each operator says.
"""
