"""Structured Streaming jobs.

Each ``start_*`` function starts a query on the given input, output and checkpoint locations. The
accompanying jobs, which take ``(spark, data_dir)``, replay a stored topic through the same query.
"""
