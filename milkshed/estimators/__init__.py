"""Numerical routines with no Spark built-in, run inside tasks on batches of series.

This package is limited to least squares, tree fitting and month-by-month recursions. Series
assembly and filtering, feature engineering, testing, scoring and ranking are Spark jobs in
``milkshed.operators``. Every function processes the series in a batch independently, so results
never depend on how Spark partitions the rows.
"""
