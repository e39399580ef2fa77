"""Data profiling and quality checks for the raw feeds and landed files."""
