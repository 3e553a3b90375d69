"""Spark SQL expression builders.

Each function takes column names or SQL strings and returns SQL that works with ``selectExpr``,
``where``, ``F.expr`` and ``spark.sql``, in batch and streaming. All expressions run in the JVM.
"""
