"""Streaming queries that keep stored tables up to date.

Late data is never dropped, so there are no watermarks. Spark delivers each micro-batch at least
once, and each one is applied as an idempotent upsert.
Every function returns the started query. Without ``every`` it processes the available data and
stops, which suits scheduled runs; with a trigger interval such as ``"5 minutes"`` it keeps running.
Static inputs, such as the lookup table and the forecasts, are snapshots taken at stream start.
"""
