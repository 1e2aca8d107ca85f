"""Operators that turn a crawl into training data for language models.

All operators follow the same conventions. Null text is treated as empty. Operators that add columns preserve
all rows and other columns, and overwrite any input column with the same name as an output column. Operators
that return a new table read only their documented columns. Ids may be null or duplicated.
"""
