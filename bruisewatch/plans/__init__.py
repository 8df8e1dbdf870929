"""Jobs of (spark, data_dir): each reads the input tables and returns a DataFrame."""
