"""Call volume and handle-time forecasting on Spark."""

__version__ = "0.1.0"
