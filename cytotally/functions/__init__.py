"""Scalar expressions composed entirely of Spark's built-in functions.

These helpers take and return Spark SQL strings for ``selectExpr``, ``where`` or ``functions.expr``.
A SQL string needs a single JVM call, whereas the ``Column`` API needs dozens per operator.
"""
