"""Avoid redundant comparisons within dense clusters of near-duplicate vectors.

Near duplicates collide in most hash tables. If a vector's largest bucket is dense, that bucket is
its *home*, and vectors with the same home form a cluster (``crowd``). Pairs within a cluster are
compared only in the home table.

A cluster's *core* is the vectors within half the threshold angle of its mean direction. By the
triangle inequality any two core vectors are linked, so their links are counted without comparison.
"""

import math

from pyspark.sql import DataFrame

from milkshed.functions.sql import (
    to_aliased_columns,
    with_columns,
    with_sequential_columns,
)
from milkshed.skew import lookup_join, with_group_aggregates
from milkshed.sources.scratch import materialize

NO_HOME_TABLE = -1
# Well above any cosine rounding error, so a core never contains a pair below the threshold.
CORE_MARGIN = 1e-9


def with_dense_clusters(
    candidates: DataFrame, threshold: float, min_bucket_rows: int
) -> DataFrame:
    """Add ``home`` (table), ``crowd`` (cluster key) and ``is_core``, using each row's ``visits``."""
    largest_bucket = "array_max(visits)"
    home_table = f"IF({largest_bucket}.count >= {min_bucket_rows}, {largest_bucket}.table_no, {NO_HOME_TABLE})"
    cluster_key = (
        f"IF(home = {NO_HOME_TABLE}, NULL, struct(scope, home, code[home] AS key))"
    )
    assigned = materialize(
        with_columns(with_columns(candidates, home=home_table), crowd=cluster_key)
    )
    members = with_sequential_columns(
        assigned.filter("crowd IS NOT NULL"),
        top="array_max(transform(embedding, x -> abs(double(x))))",
        scaled="transform(embedding, x -> x / top)",
        norm=f"sqrt({_dot_product_sql('scaled', 'scaled')})",
    )
    exploded = members.selectExpr("crowd", "norm", "posexplode(scaled) AS (axis, x)")
    axis_sums = exploded.groupBy("crowd", "axis").agg(
        *to_aliased_columns(total="sum(x / norm)")
    )
    centroid_agg = to_aliased_columns(
        centre="sort_array(collect_list(struct(axis, total))).total"
    )
    with_centroid = lookup_join(
        members, axis_sums.groupBy("crowd").agg(*centroid_agg), ["crowd"]
    )
    # If the directions cancel out, the centroid has a small norm and the cluster gets no core.
    cosine = f"{_dot_product_sql('scaled', 'centre')} / norm / greatest(sqrt({_dot_product_sql('centre', 'centre')}), 1)"
    min_cosine = math.sqrt((1 + threshold) / 2) + CORE_MARGIN
    flagged = with_centroid.selectExpr(
        *assigned.columns, f"{cosine} >= {min_cosine!r}D AS is_core"
    )
    return materialize(
        flagged.union(with_columns(assigned.filter("crowd IS NULL"), is_core="false"))
    )


def get_core_links(candidates: DataFrame) -> DataFrame:
    """Count each core vector's ``links`` within its core, with the core's lowest id as ``parent``."""
    cores = candidates.filter("is_core").select("number", "vec_id", "copies", "crowd")
    with_totals = with_group_aggregates(
        cores, ["crowd"], total="sum(copies)", parent="min(vec_id)"
    )
    return with_totals.selectExpr(
        "number", "vec_id", "total - copies AS links", "parent"
    )


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, x) -> total + x)"
