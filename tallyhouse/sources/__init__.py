"""Table schemas and the data integrity safeguards that plain Parquet directories lack."""
