"""Test suite for morrowatt."""
