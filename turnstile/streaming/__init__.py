"""Structured Streaming jobs over a folder of arriving check-in log files."""
