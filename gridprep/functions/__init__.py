"""Spark SQL expression builders.

Each builder takes column names or SQL expressions as strings and returns a SQL string. The result
can be used in ``selectExpr``, ``where`` and ``expr``, or inside a higher-order function, and is
always evaluated natively by Spark.
"""
