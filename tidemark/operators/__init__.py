"""Operators: DataFrame-to-DataFrame building blocks for event analytics."""
