"""Word counts, inverted indexes and taxi-trip analytics on Apache Spark."""

__version__ = "0.1.0"
