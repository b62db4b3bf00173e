"""Reading raw feeds and reading/writing the warehouse's Parquet tables."""
