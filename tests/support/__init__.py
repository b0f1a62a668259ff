"""Test helpers, synthetic data and pure-Python reference implementations."""
