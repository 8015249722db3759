"""Ready-made queries over landed tables; each takes (spark, tables_dir) and returns a DataFrame."""
