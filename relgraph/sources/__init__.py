"""Reading and writing graph tables: Parquet, CSV and a keyed Parquet store."""
