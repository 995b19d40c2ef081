"""Test data, pure-Python reference tokenization, and helpers for comparing results."""
