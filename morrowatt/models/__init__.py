"""Demand model training, quality gates, versioning and backtesting."""
