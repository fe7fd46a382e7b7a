"""Scalar functions implemented entirely with Spark built-ins.

Each takes and returns SQL expression strings for use in `selectExpr`, `where` or `functions.expr`.
Tables have up to 91 columns, and a SQL string needs one JVM call per column, whereas building the
equivalent tree of `Column` objects needs dozens.
"""
