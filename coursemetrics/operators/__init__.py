"""DataFrame operators, grouped by domain; each takes and returns DataFrames."""
