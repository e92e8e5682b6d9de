"""Day-ahead electricity demand forecasting for many grid zones, on Spark."""

__version__ = "0.2.0"
