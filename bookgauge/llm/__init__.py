"""Text corpus preparation for language model training: cleaning, scoring, search and packing.

Operators that add columns overwrite any input column of the same name and pass all others through.
Unless documented otherwise, they treat null text as empty, produce identical results for duplicate
rows, and return an empty DataFrame for empty input.
"""
