"""DataFrame operators: each takes tables as DataFrames and returns a DataFrame."""
