"""Operators that turn a raw corpus into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string. Columns that an operator
does not read pass through unchanged, whatever their names, unless they collide with an output column, in
which case they are overwritten. Empty input produces empty output.
"""
