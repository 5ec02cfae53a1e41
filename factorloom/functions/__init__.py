"""Scalar and window expressions.

Every function takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` or ``expr``.
A wide projection then needs a single JVM call instead of one call per ``Column`` operation,
which saves seconds of plan building in jobs with twenty features.
"""
