"""Table schemas and readers, text and Parquet sinks, and the catalog-file loader."""
