"""Operators: DataFrame-to-DataFrame steps (keying, staging, usage, dimensions,
checks, audits, history, reports, rank statistics, sketches and demand models)."""
