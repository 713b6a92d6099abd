"""Table operations. Each takes DataFrames and returns DataFrames or a fitted model."""
