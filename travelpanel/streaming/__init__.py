"""Structured Streaming jobs that keep landed tables and reports current."""
