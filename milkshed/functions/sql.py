"""Helpers for building SQL expressions and applying them to DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def to_aliased_columns(**exprs: str) -> list[Column]:
    """Return one aliased column per SQL expression, for use in ``select`` or ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def with_columns(df: DataFrame, **exprs: str) -> DataFrame:
    """Add or replace columns, evaluating every expression against the input DataFrame."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def with_sequential_columns(df: DataFrame, **exprs: str) -> DataFrame:
    """Add expensive columns in order, each evaluated once per row and available to later ones.

    Catalyst inlines an ordinary alias into the lambdas and filters that use it, which would
    repeat a whole array computation per element. A one-element generator is not inlined.
    """
    for name, expr in exprs.items():
        df = df.withColumn(name, F.expr(f"explode(array({expr}))"))
    return df


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def over(partition_keys: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause. Without partition keys, the whole table is a single partition."""
    partition_by = f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else ""
    order_by = f"ORDER BY {order}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def case_when_label(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` expression that returns the label of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    fallback = "NULL" if otherwise is None else f"'{otherwise}'"
    return f"CASE {branches} ELSE {fallback} END"


def polynomial(x: str, coefficients: Iterable[float]) -> str:
    """Build a polynomial in Horner form. ``coefficients`` starts with the constant term."""
    constant, *higher_order = coefficients
    return (
        f"({constant!r}D + ({x}) * {polynomial(x, higher_order)})"
        if higher_order
        else f"{constant!r}D"
    )


def is_finite(x: str) -> str:
    """Return false for null, NaN and infinities. Relies on Spark ordering NaN above infinity."""
    return f"coalesce(abs({x}) < double('Infinity'), false)"
