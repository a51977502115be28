"""Test helpers: table builders, result comparison, and pure-Python reference implementations."""
