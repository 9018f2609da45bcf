"""Reusable DataFrame operators: row selection, trend fits, checks, profiles,
ranking, exact quantiles and size-checked joins. Each takes and returns
DataFrames and is built from Spark's built-in expressions."""
