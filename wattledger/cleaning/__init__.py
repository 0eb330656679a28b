"""Cleaning of raw job records and reports on remaining data quality issues."""
