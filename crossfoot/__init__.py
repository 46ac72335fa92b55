"""Table reconciliation, failure tracking and ticket triage on Apache Spark."""

__version__ = "0.1.0"
