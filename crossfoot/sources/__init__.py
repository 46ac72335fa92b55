"""Data sources and storage: Parquet inputs, versioned tables and databases."""
