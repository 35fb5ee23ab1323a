"""Reports and pipeline stages. Each report takes DataFrames and returns a DataFrame."""
