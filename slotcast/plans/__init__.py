"""Predefined queries. Each takes a Spark session and the directory containing the input tables.

Queries that write output use a new subdirectory of ``spark.checkpoint.dir`` and return the written
data. To customize the output path, keys, hours or dates, call the underlying job directly.
"""
