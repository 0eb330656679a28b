"""Ingestion of raw CSV files into the fact tables and the data lake."""
