"""Preparing text corpora for language-model training: scoring, deduplication, mixing, formatting, packing.

Every operator takes DataFrames and names of columns, reads only the columns
it names, and returns its own columns keyed by the row's id, so extra columns
in the input, whatever their names, neither get in the way nor get lost.
"""
