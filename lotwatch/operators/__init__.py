"""Generic DataFrame operators with no cane lot domain logic. Column names and limits are passed as arguments.

Grouping columns (``by``) and join keys are expected to be non-null unless an operator documents otherwise.
"""
