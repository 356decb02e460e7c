"""Time-ordered training of binary classifiers on any dataset with id, period and target columns."""
