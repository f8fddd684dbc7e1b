"""Structured Streaming jobs: exports arrive over time and the tables and reports stay current."""
