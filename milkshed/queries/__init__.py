"""Built-in queries over a data directory: functions of ``(spark, data_dir)`` returning a DataFrame.

Dates and names default to the values in ``defaults`` and can be overridden by keyword. The data
directory is read-only; a query that modifies a table works on a copy in scratch space. Each
module's ``*_sql`` counterpart holds equivalent DuckDB SQL, used as an independent test oracle.
"""
