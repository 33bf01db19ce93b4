"""Reusable DataFrame operators: cleansing, record history, dense keys, ranking and lookup joins."""
