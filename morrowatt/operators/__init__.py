"""Domain-independent DataFrame operators for time series with arbitrary keys."""
