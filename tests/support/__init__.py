"""Test data and row-by-row reference implementations for validating Spark results."""
