"""Helpers that build scalar Spark SQL expressions for ``selectExpr`` and ``expr``.

They take and return strings instead of ``Column`` objects because they are
applied once per table column: a 120-column projection then costs 120 calls to
the JVM instead of several thousand.
"""
