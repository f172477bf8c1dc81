"""Builders for Spark SQL expression strings.

Each helper takes column names or SQL expressions and returns an expression, so the same helper
works in ``select``, ``where`` and ``agg`` and inside the lambdas of higher-order functions. Lambda
variables start with an underscore so that they never shadow a caller's names. User-supplied values
are never interpolated into the SQL; operators pass them as literals.
"""
