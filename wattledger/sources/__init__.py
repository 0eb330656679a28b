"""Data access for Parquet tables, versioned outputs, the raw CSV zone and relational databases."""
