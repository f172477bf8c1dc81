"""Cluster near-duplicate documents by exact shingle similarity, without all-pairs comparison.

Candidates come from the pigeonhole index in ``segments``, which is queried in three passes:

1. Screening: every document looks up its complete segment subsets. Most have enough unique subsets
   to rule out any match. The rest are deduplicated to one representative per shingle set.
2. Leader search: representatives are compared with the leaders of their posting lists. This
   connects a large cluster of near duplicates with only a few comparisons per member.
3. Probing: representatives probe subsets and one-deletion neighbours in order of cost, where a
   posting list containing only their own component is free. Every cross-component pair that shares
   a list and passes the size filter is compared. A text that cannot avoid large lists probes by
   its rarest shingles instead, which is equally complete, so there are no false negatives.

Every edge is verified against the actual words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
)

from milkshed.functions.sql import to_aliased_columns
from milkshed.llm.components import connected_components
from milkshed.llm.probes import LeaderSearchPass, ProbePass, ScreeningPass
from milkshed.llm.segments import SimilarityConfig
from milkshed.llm.tally import DistributedAggregator
from milkshed.skew import lookup_join, compute_partition_count
from milkshed.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    ensure_materialized,
)
from milkshed.workers import map_batches

# Target number of entries per block of texts and per index bucket.
ENTRIES_PER_BLOCK = 750_000
BLOCKS_PER_TASK = 64
# Compare a pair only if the larger text is the probe, the sizes are compatible, and the pair is new.
IS_DUE = """(other_size, other) < (one_size, one)
    AND other_size <= one_largest AND one_size <= other_largest
    AND (one_after = 0 OR one_after != other_after)"""


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id).

    Null, empty and blank texts have no shingles and remain singletons. So do rows with a null id,
    whose component is null. Duplicate rows are preserved, and different texts that share an id are
    treated as connected. Texts may be of any length, and empty input gives an empty result.
    """

    def build():
        shingle_counts, _, initial_components, cross_edges = _run_similarity_join(
            docs, similarity
        )
        merged_components = connected_components(
            cross_edges.select("one_label", "other_label")
        )
        labelled = _with_component(
            shingle_counts, initial_components, "doc_id", "label"
        )
        return _with_component(
            labelled, merged_components, "label", "component_id"
        ).drop("label")

    return materialize_with_cleanup(docs.sparkSession, build)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return enough id pairs (``one``, ``other``) of similar documents to connect each component.

    Transitively implied pairs, whose number is quadratic in the cluster size, are omitted.
    """

    def build():
        _, initial_edges, _, cross_edges = _run_similarity_join(docs, similarity)
        edges = initial_edges.union(cross_edges.select("one", "other")).filter(
            "one != other"
        )
        ordered = edges.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        return ordered.distinct()

    return materialize_with_cleanup(docs.sparkSession, build)


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each component.

    All columns are preserved, and repeats of a retained row are deduplicated. Rows with no id or no
    words match nothing and are retained, once per distinct id and text.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    duplicate_ids = groups.filter("component_id < doc_id").select("doc_id")
    packed = docs.select("doc_id", struct("*").alias("document"))
    deduplicated = packed.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    if groups.groupBy("doc_id").count().filter("count > 1").count():
        deduplicated = deduplicated.withColumn("content", sha2("document.text", 256))
        deduplicated = deduplicated.dropDuplicates(["doc_id", "content"])
    return deduplicated.select("document.*")


def _run_similarity_join(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, ...]:
    """Return shingle counts, duplicate and leader edges, their components, and edges across those."""
    texts = ensure_materialized(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    screened = _run_index_pass(texts, ScreeningPass(similarity))
    representatives = materialize(_deduplicate_shingle_sets(screened))
    candidates = _run_index_pass(
        _label_by_originality(representatives), LeaderSearchPass(similarity)
    )
    leader_edges = _verified(_get_leader_pairs(candidates), candidates, similarity)
    initial_edges = materialize(
        leader_edges.union(_link_exact_duplicates(screened, representatives))
    )
    initial_components = connected_components(initial_edges)
    labelled = _with_component(
        candidates.drop("leaders"), initial_components, "doc_id", "label"
    )
    cross_pairs = _get_cross_component_pairs(
        _run_index_pass(materialize(labelled), ProbePass(similarity))
    )
    cross_edges = _verified(cross_pairs, candidates, similarity)
    return (
        screened.select("doc_id", "n_shingles"),
        initial_edges,
        initial_components,
        cross_edges,
    )


def _run_index_pass(
    texts: DataFrame, step: ScreeningPass | LeaderSearchPass | ProbePass
) -> DataFrame:
    """Build the index over ``texts`` and query it for each block of texts."""
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0] or 0
    )
    num_blocks = compute_partition_count(
        texts, total_bytes * step.entries_per_byte, ENTRIES_PER_BLOCK
    )
    blocks = texts.withColumn("block", pmod(F.hash("doc_id", "text"), lit(num_blocks)))
    aggregator = DistributedAggregator(
        num_blocks,
        step.totals,
        tasks=compute_partition_count(texts, num_blocks, BLOCKS_PER_TASK),
    )
    return materialize(aggregator.run(blocks, step.post, step.use, step.results))


def _deduplicate_shingle_sets(screened: DataFrame) -> DataFrame:
    candidates = screened.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    first_doc = F.min(struct("doc_id", "rarity", "text")).alias("first")
    return candidates.groupBy("digest").agg(first_doc).select("digest", "first.*")


def _link_exact_duplicates(
    screened: DataFrame, representatives: DataFrame
) -> DataFrame:
    members = screened.select("digest", "doc_id").dropna()
    representative_ids = representatives.selectExpr("digest", "doc_id AS first_id")
    return lookup_join(members, representative_ids, ["digest"]).select(
        "doc_id", "first_id"
    )


def _label_by_originality(representatives: DataFrame) -> DataFrame:
    """Label texts by rarity, so the likeliest original (least unique content) ranks lowest."""
    scaled_rarity = "bigint(rarity * 65535)"
    tiebreak = "shiftrightunsigned(xxhash64(digest), 17)"
    return representatives.selectExpr(
        "doc_id", "text", f"shiftleft({scaled_rarity}, 47) | {tiebreak} AS label"
    )


def _get_leader_pairs(probed: DataFrame) -> DataFrame:
    followers = probed.selectExpr("doc_id AS one", "explode(leaders) AS label")
    pairs = lookup_join(
        followers, probed.selectExpr("label", "doc_id AS other"), ["label"]
    )
    return pairs.select("one", "other")


def _get_cross_component_pairs(probed: DataFrame) -> DataFrame:
    """Pair each text with equal-sized or smaller texts of other components in the lists it probes."""
    probes, postings = (
        probed.filter(role_filter).selectExpr(
            "list",
            f"doc_id AS {side}",
            *(
                f"{name} AS {side}_{name}"
                for name in ("label", "size", "largest", "after")
            ),
        )
        for side, role_filter in (("one", "probes"), ("other", "NOT probes"))
    )
    # Join probes to a list's components before its members, to avoid pairs within a component.
    best_case_aggs = to_aliased_columns(
        other="min(struct(other_size, other)).other",
        other_size="min(other_size)",
        other_largest="max(other_largest)",
        other_after="IF(min(other_after) = max(other_after), min(other_after), 0)",
    )
    list_components = postings.groupBy("list", "other_label").agg(*best_case_aggs)
    matches = lookup_join(probes, list_components, ["list"]).filter(
        f"one_label != other_label AND {IS_DUE}"
    )
    matched_probes = matches.select(*probes.columns, "other_label")
    pairs = lookup_join(postings, matched_probes, ["list", "other_label"]).filter(
        IS_DUE
    )
    return pairs.select("one", "other", "one_label", "other_label").distinct()


def _verified(
    pairs: DataFrame, known: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose texts meet the similarity threshold."""
    sides = pairs.selectExpr("*", "posexplode(array(one, other)) AS (side, doc_id)")
    texts = lookup_join(
        sides, known.selectExpr("doc_id", "binary(text) AS text"), ["doc_id"]
    )
    texts_by_side = (
        collect_list(when(col("side") == side, col("text"))) for side in (0, 1)
    )
    pairs_with_texts = texts.groupBy(*pairs.columns).agg(*texts_by_side)

    def filter_similar(batch, arrow_schema):
        is_similar = [
            any(
                similarity.holds(a, b)
                for a in left_texts.as_py()
                for b in right_texts.as_py()
            )
            for left_texts, right_texts in zip(*batch.columns[-2:])
        ]
        yield batch.select(arrow_schema.names).filter(is_similar)

    return map_batches(pairs_with_texts, filter_similar, pairs.schema.toNullable())


def _with_component(
    rows: DataFrame, components: DataFrame, node: str, name: str
) -> DataFrame:
    joined = lookup_join(
        rows, components.withColumnRenamed("node", node), [node], "left"
    )
    return joined.withColumn(name, coalesce("component", node)).drop("component")
