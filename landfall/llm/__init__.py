"""Operators that turn an ingested text corpus into training data for language models.

Unless documented otherwise, each operator preserves all input rows (including duplicates), treats null text as empty,
and passes other columns through unchanged. An output column replaces any input column of the same name.
"""
