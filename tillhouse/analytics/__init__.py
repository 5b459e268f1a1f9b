"""Reports over the silver and gold tables. Every function takes DataFrames and returns a DataFrame."""
