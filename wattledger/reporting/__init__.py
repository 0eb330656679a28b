"""Reporting views and dashboard panels built on the stored tables."""
