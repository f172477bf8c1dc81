"""Skew-tolerant joins, group aggregates and row numbering.

Windows over a single series are always safe, since the calendar bounds its length. These helpers
are for unbounded groups, such as the runs, models or areas of one market. They measure skew by row
count rather than bytes, run the same steps at any data size, and compute their input only once.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod, spark_partition_id

from milkshed.functions.sql import to_aliased_columns, over, with_columns
from milkshed.sources.scratch import materialize, ensure_materialized

# Session config keys and their defaults.
HOT_KEY_ROWS = "spark.milkshed.hotKeyRows", 200_000
TASK_ROWS = "spark.milkshed.taskRows", 500_000
# Rows are counted per key hash bucket, so the shuffle and collect stay small at any key
# cardinality. To be hot, a bucket must also exceed HOT_FACTOR times the mean bucket size.
KEY_BUCKETS = 16_384
HOT_FACTOR = 4
# Bloom filter size in 64-bit words, which bounds the broadcast at any key cardinality.
FILTER_WORDS = 2**20
# Writing this many rows to a shuffle takes about as much memory as aggregating one row.
SEND_FACTOR = 8
# Each pass rescans the files. Beyond this limit, tasks shuffle more rows each and may spill.
MOST_PASSES = 16


def compute_partition_count(
    df: DataFrame, total_work: float = 0, work_per_task: float = 1
) -> int:
    """Return the session's default partition count, or more if ``total_work`` requires it."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions,
        math.ceil(total_work / work_per_task),
    )


def repartition_for_compute(
    df: DataFrame, keys: Sequence[str], min_partitions: int = 0
) -> DataFrame:
    """Repartition by ``keys`` before CPU-heavy work, since AQE sizes partitions only by bytes."""
    num_partitions = compute_partition_count(df, min_partitions)
    return df.repartition(num_partitions, *map(expr, keys)) if keys else df


def estimate_scan_partitions(scan_df: DataFrame) -> int:
    """Return a partition count that bounds the rows per task when grouping or sorting ``scan_df``.

    AQE coalesces small partitions, but never splits those of an aggregate or window.
    """
    return compute_partition_count(
        scan_df, scan_df.count(), _get_rows_per_task(scan_df)
    )


def repartition_by_size(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that aggregates and windows on them need no further shuffle.

    A task buffers all of its output to a wide shuffle, and Spark splits files by compressed size,
    never within a row group. Input splits with very many rows are therefore read in several
    passes, each of which shuffles a disjoint subset of the keys.
    """
    rows, key_columns = ensure_materialized(rows), [expr(key) for key in keys]
    split_sizes = [
        size for _, size in rows.groupBy(spark_partition_id()).count().collect()
    ]
    rows_per_task = _get_rows_per_task(rows)
    num_passes = min(
        math.ceil(max(split_sizes, default=0) / (SEND_FACTOR * rows_per_task)),
        MOST_PASSES,
    )
    if num_passes > 1:
        pass_id = pmod(F.hash(*key_columns), num_passes)
        rows = reduce(
            DataFrame.union, [rows.filter(pass_id == i) for i in range(num_passes)]
        )
    return rows.repartition(
        compute_partition_count(rows, sum(split_sizes), rows_per_task), *key_columns
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a smaller ``lookup`` (inner, left, semi or anti), salting hot keys.

    The salt comes from each row's position in the scan, which spreads even exact duplicates and is
    reproducible on task retry. Only lookup rows in hot buckets are replicated. If ``rows`` are
    distinct, pass their source scan as ``counted`` to count keys there and skip materialising them.
    """
    if counted is None:
        rows = counted = ensure_materialized(rows)
        salt_source = "monotonically_increasing_id()"
    else:
        salt_source = "xxhash64(*)"
    salt_count = _salt_count_expr(counted, keys)
    left_columns = rows.columns
    salted = with_columns(rows, salt=f"pmod(hash({salt_source}), {salt_count})")
    replicated_lookup = with_columns(
        lookup, salt=f"explode(sequence(0, {salt_count} - 1))"
    )
    joined = salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
    added_columns = [name for name in joined.columns if name not in left_columns]
    return joined.select(*left_columns, *added_columns)


def split_by_bloom_filter(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible and impossible ``other_df`` matches.

    Uses a Bloom filter with two bits per key, so only the first result needs an exact join. The
    false positive rate is about 1% if ``other_df`` has 3 million keys, and 20% at 20 million.
    """
    key_hash = _key_hash_expr(rows, keys)
    # Shift distances are taken modulo 64.
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift})))" for shift in (40, 48)
    )
    bloom_exprs = {"word_no": f"pmod({key_hash}, {FILTER_WORDS})", "key_bits": bit_mask}
    bloom_filter = (
        other_df.select(to_aliased_columns(**bloom_exprs))
        .groupBy("word_no")
        .agg(*to_aliased_columns(word="bit_or(key_bits)"))
    )
    probed = with_columns(rows, **bloom_exprs).join(
        broadcast(bloom_filter), "word_no", "left"
    )
    may_match = expr("nvl(word, 0) & key_bits = key_bits")
    return tuple(
        probed.filter(condition).select(rows.columns)
        for condition in (may_match, ~may_match)
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute ``aggregates`` per group and join them back to each row."""
    keyed = _with_group_key(ensure_materialized(rows), keys)
    aggregated = keyed.groupBy("group_key").agg(*to_aliased_columns(**aggregates))
    return lookup_join(keyed, aggregated, ["group_key"]).drop("group_key")


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    number: str,
    previous: Mapping[str, str] | None = None,
    size: str | None = None,
) -> DataFrame:
    """Add ``row_number`` as ``number``, and a ``lag`` for each alias and column in ``previous``.

    ``order`` must be unique within a group; ``size`` names a column for the group's row count.
    Groups are range-partitioned and each range is numbered separately, so the group-wide window
    processes only one summary row per range.
    """
    previous = previous or {}
    ranges = ensure_materialized(rows).repartitionByRange(
        compute_partition_count(rows), *keys, *order
    )
    ranges = materialize(ranges.withColumn("range_no", spark_partition_id()))
    range_key = [*keys, "range_no"]
    group_window = over(keys, "range_no")
    last_values = {
        alias: f"max_by({column}, struct({', '.join(order)}))"
        for alias, column in previous.items()
    }
    summaries = ranges.groupBy(*range_key).agg(
        *to_aliased_columns(range_size="count(*)", **last_values)
    )
    range_offsets = _with_group_key(summaries, range_key).selectExpr(
        "group_key",
        f"sum(range_size) {group_window} - range_size AS rows_before",
        f"sum(range_size) {over(keys)} AS group_size",
        *(f"lag({alias}) {group_window} AS carried_{alias}" for alias in previous),
    )
    range_window = over(["group_key"], ", ".join(order))
    lags = {
        alias: f"lag({column}) {range_window}" for alias, column in previous.items()
    }
    numbered = with_columns(
        _with_group_key(ranges, range_key),
        **{number: f"row_number() {range_window}"},
        **lags,
    )
    return numbered.join(range_offsets, "group_key").selectExpr(
        *rows.columns,
        f"int({number} + rows_before) AS {number}",
        *(
            f"IF({number} = 1, carried_{alias}, {alias}) AS {alias}"
            for alias in previous
        ),
        *([f"group_size AS {size}"] if size else []),
    )


def _get_rows_per_task(rows: DataFrame) -> int:
    conf_key, default = TASK_ROWS
    return int(rows.sparkSession.conf.get(conf_key, str(default)))


def _with_group_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap ``keys`` in a struct so that joins are null-safe, matching window partitioning."""
    return with_columns(rows, group_key=f"struct({', '.join(keys)})")


def _key_hash_expr(rows: DataFrame, keys: Sequence[str]) -> str:
    dtypes = dict(rows.dtypes)
    # Cast the keys so that both sides of a join produce the same hash.
    typed_keys = ", ".join(f"cast({key} AS {dtypes[key]})" for key in keys)
    return f"xxhash64({typed_keys})"


def _salt_count_expr(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL expression for the number of salt values each key needs."""
    bucket_expr = f"int(pmod({_key_hash_expr(rows, keys)}, {KEY_BUCKETS}))"
    counts = dict(rows.groupBy(expr(bucket_expr)).count().collect())
    conf_key, default = HOT_KEY_ROWS
    mean_bucket_size = sum(counts.values()) / KEY_BUCKETS
    threshold = max(
        int(rows.sparkSession.conf.get(conf_key, str(default))),
        HOT_FACTOR * mean_bucket_size,
    )
    hot_buckets = sorted(
        (bucket for bucket in counts if counts[bucket] > threshold), key=counts.get
    )[::-1]
    if not hot_buckets:
        return "1"
    map_entries = ", ".join(
        f"{bucket}, {math.ceil(HOT_FACTOR * counts[bucket] / threshold)}"
        for bucket in hot_buckets
    )
    return f"IF({bucket_expr} IN ({', '.join(map(str, hot_buckets))}), map({map_entries})[{bucket_expr}], 1)"
