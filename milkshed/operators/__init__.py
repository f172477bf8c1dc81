"""DataFrame-to-DataFrame transformations.

Time series operators take ``keys``, the columns that identify a series: ``["market_id"]``
for markets, ``["market_id", "area_code"]`` for areas, and ``[]`` for a single national series.
"""
