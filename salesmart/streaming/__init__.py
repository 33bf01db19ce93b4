"""Structured Streaming jobs over a landing folder of extract lines."""
