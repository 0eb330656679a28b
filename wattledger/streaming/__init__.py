"""Structured Streaming jobs that incrementally update the store, rollups and predictions.

Data from sites can arrive weeks late, so no job sets a watermark and late rows are always processed.
"""
