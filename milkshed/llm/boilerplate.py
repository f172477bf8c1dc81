"""Remove boilerplate lines that appear on many sites, using only DataFrame functions.

A line repeated within one site is treated as content; a line shared by many sites is boilerplate.
Distinct sites per line are estimated with a HyperLogLog sketch, which has a fixed size and can be
merged by aggregation within or across crawls. An exact count is computed only for lines whose
estimate is too close to the threshold to be reliable.

A document copied to many sites is also content, and deduplication should keep one copy of it. Each
distinct text therefore contributes one *vote* per line, attributed to its first site in sort order.

Texts are split on line feeds, and lines are trimmed and compared by a 64-bit hash. Blank lines are
never boilerplate. Documents with a null site do not count towards any line but are still cleaned.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    split,
    struct,
    xxhash64,
)

from milkshed.functions.sql import to_aliased_columns
from milkshed.skew import lookup_join
from milkshed.sources.scratch import materialize, materialize_with_cleanup

MIN_SITES = 3
SKETCH_BITS = 10
# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_MARGIN_STD_ERRORS = 6
WHITESPACE_LITERAL = r"' \t\r\u000B\u000C'"


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    bits: int = SKETCH_BITS,
    valid_votes: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each row as a ``document`` struct with ``clean_text``, ``n_lines`` and ``n_removed``.

    A line is removed from every text if it has votes from at least ``min_sites`` distinct sites.
    If given, ``valid_votes`` filters the votes for those lines, and the sites are then recounted.

    Null and empty texts are unchanged and have zero lines. Duplicate rows are preserved, texts may
    have any length, extra columns of any name are kept inside ``document``, and an empty input
    returns an empty result.
    """

    def find_removals():
        hashed_docs = materialize(hash_lines(docs, site_col))
        votes = build_line_votes(hashed_docs)
        boilerplate = find_boilerplate_lines(
            votes, build_site_sketches(votes, bits), min_sites, bits
        )
        if valid_votes:
            candidate_votes = lookup_join(
                votes, boilerplate, ["line_hash"], "left_semi"
            )
            boilerplate = _count_sites_exactly(valid_votes(candidate_votes), min_sites)
        lines = hashed_docs.selectExpr(
            "doc_key", "posexplode(hashes) AS (line_no, line_hash)"
        )
        removed_lines = lookup_join(lines, boilerplate, ["line_hash"], "left_semi")
        return removed_lines.groupBy("doc_key").agg(
            *to_aliased_columns(removed="collect_set(line_no)")
        )

    removals = materialize_with_cleanup(docs.sparkSession, find_removals)
    keyed_docs = docs.select(doc_key(), struct("*").alias("document"))
    # A shuffle hash join avoids sorting the texts, so they are written once and never spilled.
    joined = keyed_docs.join(removals.hint("shuffle_hash"), "doc_key", "left")
    joined = joined.select(
        "document", "removed", _split_lines(col("document.text")).alias("lines")
    )
    clean_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), no -> lines[no])"
    return joined.selectExpr(
        "document",
        rf"IF(removed IS NULL, document.text, array_join({clean_lines_expr}, '\n')) AS clean_text",
        "coalesce(array_size(lines), 0) AS n_lines",
        "coalesce(array_size(removed), 0) AS n_removed",
    )


def hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return each row's ``doc_key``, ``site`` and line ``hashes``. Blank lines hash to null."""
    lines_col = _split_lines(col("text")).alias("lines")
    trimmed_expr = f"transform(lines, line -> btrim(line, {WHITESPACE_LITERAL}))"
    hashes_expr = f"transform({trimmed_expr}, content -> IF(content = '', NULL, xxhash64(content)))"
    split_docs = docs.select(
        doc_key(), col(site_col).cast("string").alias("site"), lines_col
    )
    return split_docs.selectExpr("doc_key", "site", f"{hashes_expr} AS hashes")


def build_line_votes(hashed_docs: DataFrame) -> DataFrame:
    """Return a row per distinct text and ``line_hash``, with ``site``, ``doc_key``, ``n_lines``."""
    dedup_aggs = to_aliased_columns(
        doc_key="min(doc_key)", site="min(site)", hashes="array_distinct(first(hashes))"
    )
    distinct_texts = materialize(
        hashed_docs.filter("site IS NOT NULL")
        .groupBy("doc_key.text_hash")
        .agg(*dedup_aggs)
    )
    line_cols = to_aliased_columns(n_lines="size(hashes)", line_hash="explode(hashes)")
    return distinct_texts.select("doc_key", "site", *line_cols).filter(
        "line_hash IS NOT NULL"
    )


def build_site_sketches(votes: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Build an HLL ``sketch`` of each line's sites. A task shuffles one per line, even for hot keys."""
    sketch = hll_sketch_agg(xxhash64("site"), bits)
    return votes.groupBy("line_hash").agg(sketch.alias("sketch"))


def merge_sketches(*crawl_sketches: DataFrame) -> DataFrame:
    """Merge per-crawl sketches into one sketch per line, as if built from all crawls together."""
    unioned = reduce(DataFrame.unionByName, crawl_sketches)
    return unioned.groupBy("line_hash").agg(hll_union_agg("sketch").alias("sketch"))


def find_boilerplate_lines(
    votes: DataFrame, sketches: DataFrame, min_sites: int, bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line_hash``, ``sites`` and ``is_exact`` for lines on at least ``min_sites`` sites."""
    margin = 1 + min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**bits)
    estimates = sketches.select(
        "line_hash", hll_sketch_estimate("sketch").alias("sites")
    )
    candidates = materialize(estimates.filter(col("sites") >= min_sites - margin))
    is_above_margin = col("sites") > min_sites + margin
    borderline_votes = lookup_join(
        votes, candidates.filter(~is_above_margin), ["line_hash"], "left_semi"
    )
    confirmed = _count_sites_exactly(borderline_votes, min_sites).withColumn(
        "is_exact", lit(True)
    )
    return confirmed.unionByName(
        candidates.filter(is_above_margin).withColumn("is_exact", lit(False))
    )


def doc_key() -> Column:
    """Build a composite key that distinguishes texts even when ``doc_id`` is duplicated or null."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc_key")


def _count_sites_exactly(votes: DataFrame, min_sites: int) -> DataFrame:
    site_counts = votes.groupBy("line_hash").agg(count_distinct("site").alias("sites"))
    return site_counts.filter(col("sites") >= min_sites)


def _split_lines(text: Column) -> Column:
    return split(nullif(text, lit("")), "\n")
