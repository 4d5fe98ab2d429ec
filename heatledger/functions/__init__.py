"""Scalar expression builders. Each takes Spark SQL expression strings and returns a new one.

The expressions use only built-in functions, so they run inside the JVM and work in ``selectExpr``,
``where`` and ``spark.sql``. None depends on the session time zone or ANSI mode.
"""
