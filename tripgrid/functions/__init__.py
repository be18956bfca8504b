"""Builders for Spark SQL expression strings, used with ``selectExpr``, ``where`` and ``expr``.

Each function takes SQL expressions and returns one that is safe to embed in a larger expression.
Strings keep the arithmetic readable, and a long expression needs only one JVM call, whereas the
Column API would make several per operator.
"""
