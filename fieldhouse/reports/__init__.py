"""Reports over the loaded tables. Each takes the tables it needs and returns a DataFrame."""
