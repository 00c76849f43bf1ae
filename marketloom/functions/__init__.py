"""Row-level rules, written as Spark SQL expressions.

Each helper takes column names or expressions as strings and returns a SQL expression string, so the
same rule works in ``selectExpr``, ``where`` and ``spark.sql`` and always runs inside the JVM.
"""
