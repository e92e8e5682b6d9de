"""Forecast issuing, the write-once forecast log, and the accuracy metrics computed from it."""
