"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, so the same definition works in
``selectExpr``, higher-order function bodies and ``CREATE FUNCTION``. All expressions are
evaluated in the JVM.
"""
