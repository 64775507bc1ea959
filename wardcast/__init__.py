"""Spark jobs for ICU bed occupancy forecasting and monitoring."""

__version__ = "0.1.0"
