"""turnstile: daily venue usage and capacity analytics on Spark.

See README.md for the jobs and how to run them.
"""
