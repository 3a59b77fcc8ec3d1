"""Scalar, aggregate and window expressions.

These helpers take and return Spark SQL strings. Most are applied to dozens of signal columns at once or nested inside
lambdas, and a string needs one JVM call whereas a `Column` tree needs one per node. Results do not depend on the
session time zone or on ANSI mode.
"""
