"""Exclude near-duplicate documents from boilerplate line votes, without Python UDFs.

If near-duplicate removal runs after boilerplate removal, a text that many sites have copied with
small changes would lose most of its lines first, leaving no intact member of its cluster. Votes
from near duplicates of a line's *leader* (its most likely original) are therefore discarded. Each
text is compared with one leader per line, so the work is not quadratic in the cluster size.

Near duplicates must meet the same Jaccard threshold as in ``jaccard``, but on word bigrams. For
pages that share a footer, this gives the same similarity as five-word shingles. It also catches
copies with scattered word changes, which longer shingles may narrowly miss, so these cannot cause
lines to be removed from the original.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import size, translate

from milkshed.functions.sql import to_aliased_columns, with_sequential_columns
from milkshed.llm.boilerplate import doc_key
from milkshed.llm.segments import SimilarityConfig
from milkshed.llm.spelling import UPPERCASE_LETTERS
from milkshed.skew import lookup_join
from milkshed.sources.scratch import materialize


def without_near_copies(
    votes: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(words=2),
) -> DataFrame:
    """Drop ``boilerplate.build_line_votes`` rows cast by near duplicates of the line's leader.

    The leader is the most likely original: the text with the highest fraction of shared lines.
    Ties are broken by the most shared lines, then by the smallest id.
    """
    by_doc = votes.groupBy("doc_key", "site", "n_lines")
    doc_lines = materialize(
        by_doc.agg(*to_aliased_columns(shared="collect_list(line_hash)"))
    )
    rank_key = "struct(-size(shared) / n_lines, -size(shared), doc_key)"
    votes = doc_lines.select(
        "doc_key",
        "site",
        *to_aliased_columns(claim=rank_key, line_hash="explode(shared)"),
    )
    leaders = votes.groupBy("line_hash").agg(
        *to_aliased_columns(leader="min(claim).doc_key")
    )
    votes_with_leader = materialize(
        lookup_join(votes.drop("claim"), leaders, ["line_hash"])
    )

    leaders_by_doc = votes_with_leader.groupBy("doc_key").agg(
        *to_aliased_columns(leaders="collect_set(leader)")
    )
    shingle_sets = materialize(_with_shingles(leaders_by_doc, docs, similarity.words))
    return votes_with_leader.join(
        _find_similar_pairs(shingle_sets, *similarity.ratio),
        ["doc_key", "leader"],
        "left_anti",
    )


def _with_shingles(df: DataFrame, docs: DataFrame, shingle_size: int) -> DataFrame:
    """Add each text's set of hashed shingles as ``own``, and the size of that set as ``n``."""
    texts = docs.select(doc_key(), "text").join(df.hint("shuffle_hash"), "doc_key")
    lowercased = texts.withColumn(
        "text", translate("text", UPPERCASE_LETTERS, UPPERCASE_LETTERS.lower())
    )
    tokenized = with_sequential_columns(
        lowercased, words=r"array_remove(split(text, r'\s'), '')"
    )
    shingle_hash = f"hash({', '.join(f'get(words, at + {offset})' for offset in range(shingle_size))})"
    shingles = f"transform(sequence(0, greatest(size(words) - {shingle_size}, 0)), at -> {shingle_hash})"
    shingle_sets = tokenized.selectExpr(
        *df.columns, f"array_distinct({shingles}) AS own"
    )
    return shingle_sets.dropDuplicates(["doc_key"]).withColumn("n", size("own"))


def _find_similar_pairs(
    shingle_sets: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Return the (text, leader) pairs with Jaccard similarity >= ``numerator / denominator``.

    Pairs are prefiltered by set size to avoid shuffling sets that cannot meet the threshold.
    """
    meets_threshold = (
        f"{{}} * {denominator + numerator}L >= (n + other_n) * {numerator}L".format
    )
    leader_sets = shingle_sets.filter("array_contains(leaders, doc_key)")
    leader_sets = leader_sets.selectExpr(
        "doc_key AS leader", "own AS other", "n AS other_n"
    )
    pairs = shingle_sets.selectExpr(
        "doc_key", "n", "explode(array_remove(leaders, doc_key)) AS leader"
    )
    with_sizes = lookup_join(pairs, leader_sets.drop("other"), ["leader"])
    candidates = with_sizes.filter(meets_threshold("least(n, other_n)")).hint(
        "shuffle_hash"
    )
    with_doc_set = shingle_sets.select("doc_key", "own").join(candidates, "doc_key")
    with_both_sets = lookup_join(
        with_doc_set, leader_sets.drop("other_n"), ["leader"], counted=pairs
    )
    return with_both_sets.filter(meets_threshold("size(array_intersect(own, other))"))
