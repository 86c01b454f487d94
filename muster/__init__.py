"""Feature engineering, classification and group-level correction of predictions on Spark."""

__version__ = "0.1.0"
