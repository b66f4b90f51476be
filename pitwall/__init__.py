"""Race timing and telemetry analytics on Apache Spark."""

__version__ = "0.1.0"
