"""Load, diagnose, forecast and report raw-milk intake for any number of markets, on Spark."""

__version__ = "0.1.0"
