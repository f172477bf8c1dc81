import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milkshed.llm import jaccard, probes, queries
from milkshed.llm.components import connected_components
from milkshed.llm.probes import ProbePass, ScreeningPass
from milkshed.llm.segments import SimilarityConfig, allocate_points
from milkshed.llm.tally import DistributedAggregator
from milkshed.llm.words import mix64
from tests.llm.made_up import documents, in_order, prose


def shingles(text, size=5):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, threshold_pct=75):
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair for ids in inverted_index.values() for pair in combinations(sorted(ids), 2)
    }
    return [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]


def smallest_reachable(nodes, edges):
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def brute_force_clusters(rows):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    components = smallest_reachable(
        shingle_sets, brute_force_similar_pairs(shingle_sets)
    )
    return in_order(
        (doc_id, len(shingles(text)), components.get(doc_id)) for doc_id, text in rows
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def run_index_pass(index_pass, texts):
    """Run one index pass over a single block."""
    ids = np.arange(len(texts))
    block = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), "label": ids}
    )
    return index_pass.use(
        block, DistributedAggregator(1, index_pass.totals).totals_of
    ).to_pylist()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 80), max_size=12), min_size=2, max_size=12),
    st.integers(0, 70),
    st.sampled_from([30, 50, 75, 90, 100]),
    st.sampled_from([0, 3, 32]),
)
def test_every_similar_pair_shares_a_probed_posting_list(
    differences, n_shared, threshold_pct, max_list_length
):
    sets = [set(range(n_shared)) ^ difference for difference in differences]
    texts = [" ".join(map(str, tokens)) for tokens in sets]
    config = SimilarityConfig(words=1, threshold=threshold_pct / 100)
    screened = run_index_pass(ScreeningPass(config), texts)
    postings = defaultdict(dict)
    with patch.object(probes, "LONGEST_LIST", max_list_length):
        for row in run_index_pass(ProbePass(config), texts):
            postings[row["doc_id"], row["probes"]][row["list"]] = row
    assert [row["n_shingles"] for row in screened] == list(map(len, sets))
    for pair in brute_force_similar_pairs(dict(enumerate(sets)), threshold_pct):
        small, large = sorted(pair, key=lambda i: (len(sets[i]), i))
        assert screened[small]["digest"] and screened[large]["digest"]
        probed, indexed = postings[large, True], postings[small, False]
        assert any(
            len(sets[small]) <= probed[list_key]["largest"]
            and len(sets[large]) <= indexed[list_key]["largest"]
            and not probed[list_key]["after"] == indexed[list_key]["after"] != 0
            for list_key in probed.keys() & indexed.keys()
        )


def test_allocates_points_to_shortest_posting_lists():
    points = allocate_points(
        np.array([0, 900, 2, 0]), np.array([1, 0, 50, 700]), points=4
    )
    assert points.tolist() == [2, 0, 1, 1]


def test_groups_match_brute_force_on_borderline_and_edge_cases(spark):
    texts = [
        apply_random_edits(prose(base_seed, size), n_edits, seed)
        for base_seed, size in enumerate([9, 20, 36, 67, 70, 130, 260])
        for seed, n_edits in enumerate([0, 1, 1, 2, 2, 3, 4, 6, 9, 14])
    ]
    texts += [" ".join(prose(50, 400).split()[i : i + 100]) for i in range(0, 300, 12)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "A\tB\x0bC",
        "a b c",
        "É",
        "é",
        "a\xa0b c",
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        long_text := prose(60, 200_000),
        apply_random_edits(long_text, 4000, 1),
    ]
    ids = random.Random(0).sample(range(-(2**62), 2**62 - 1), len(texts))
    rows = [*zip(ids, texts), (ids[0], texts[0]), (None, texts[0]), (None, texts[0])]
    assert in_order(
        jaccard.find_near_duplicate_groups(documents(spark, rows)).collect()
    ) == (brute_force_clusters(rows))


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    rows = [(i, apply_random_edits(prose(1, 120), 1 + i % 8, i)) for i in range(600)]
    rows += [(600, prose(1, 120))]
    rows += [(700 + i, f"{prose(2, 25)} {prose(700 + i, 40)}") for i in range(600)]
    docs_df = documents(
        spark, rows + [rows[0], (None, "no id"), (None, "no id"), (2000, None)]
    )
    deduplicated_df = jaccard.drop_near_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {component for *_, component in brute_force_clusters(rows)} | {
        2000,
        None,
    }
    assert in_order(deduplicated_df.select("doc_id").collect()) == in_order(
        zip(expected)
    )
    assert sum(pair_counts) < 4 * 600


def test_pairs_meet_similarity_threshold_and_span_their_components(spark):
    words = prose(50, 400).split()
    shingle_sets = {
        i: shingles(" ".join(words[i : i + 100])) for i in [*range(0, 150, 6), 300]
    }
    rows = [(i, " ".join(words[i : i + 100])) for i in shingle_sets]
    pairs = in_order(jaccard.find_similar_pairs(documents(spark, rows)).collect())
    assert set(pairs) <= set(brute_force_similar_pairs(shingle_sets))
    assert set(smallest_reachable(shingle_sets, pairs).values()) == {0, 300}


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(10_000), 300)
    leaves = range(20_000, 23_000)
    edges = [
        *zip(path, path[1:]),
        *((22_000, leaf) for leaf in leaves),
        (-5, -5),
        (-2, -3),
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    assert in_order(actual_df.collect()) == in_order(
        x for x in expected.items() if x[0] != x[1]
    )


def test_config_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_groups_match_brute_force_on_shared_dataset(spark, data_dir, table):
    rows = [(row["doc_id"], row["text"]) for row in table("documents")]
    actual_df = queries.near_duplicate_groups(spark, data_dir)
    assert in_order(actual_df.collect()) == brute_force_clusters(rows)


@pytest.mark.parametrize("direct_buckets", [1, 100])
def test_aggregates_many_blocks_with_few_tasks_directly_or_via_relays(
    spark, direct_buckets
):
    def emit_counts(block):
        keys = mix64(block["key"].to_numpy())
        return keys, {"n": np.ones(len(keys))}

    def attach_totals(block, lookup_totals):
        return pa.table(
            {"key": block["key"], "n": lookup_totals(*emit_counts(block))["n"]}
        )

    input_df = spark.range(3000).selectExpr(
        "int(id % 37) AS block", "id * id % 1999 AS key"
    )
    aggregator = DistributedAggregator(
        37, {"n": (np.int64, np.add)}, tasks=3, direct_buckets=direct_buckets
    )
    totals = aggregator.run(
        input_df, emit_counts, attach_totals, "key bigint, n bigint"
    ).collect()
    counts = Counter(i * i % 1999 for i in range(3000))
    assert Counter(map(tuple, totals)) == {(key, n): n for key, n in counts.items()}
