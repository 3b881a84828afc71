"""Ready-made jobs over the stored tables of a sensor network.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
tables as ``<name>.parquet``, and returns a lazy DataFrame. Jobs fix the
parameters a dashboard or a nightly run would pass (ranges, as-of time,
windows); the operators they compose take those as arguments.
"""
