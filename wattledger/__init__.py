"""Energy analytics for CI/CD jobs on Apache Spark."""

__version__ = "0.1.0"
