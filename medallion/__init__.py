"""Incremental bronze -> silver -> gold order analytics on Spark.

The package lands raw orders idempotently per load date, validates and
quarantines them, keeps the newest version of every order, maintains daily
product sales incrementally, gates each run on data-quality checks and plans
table maintenance. It also taxes, summarises and routes transaction batches.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst can prune, push down and fuse the plans.
Only ``sources.tables``, ``plans`` and ``streaming`` write.
"""

__all__ = ["schemas"]
