"""Reading and writing marketplace tables: Parquet, CSV, catalog and JSON."""
