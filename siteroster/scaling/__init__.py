"""Skew-tolerant primitives that stay distributed when one key holds much of the data."""
