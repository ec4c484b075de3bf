"""Source table readers for Parquet folders and relational databases."""
