"""Jobs binding the operators to tables: each takes (spark, folder) and returns a DataFrame."""
