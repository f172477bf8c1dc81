import random
from itertools import product

import pytest

from milkshed.llm import spelling
from tests.llm import plain
from tests.llm.made_up import documents, in_order, prose, with_conflicting_columns


def occurrences(spark, words):
    return with_conflicting_columns(
        spark.createDataFrame(list(zip(words)), "word string").coalesce(2)
    )


def test_resolves_forms_ties_and_roots_in_edge_case_documents(spark):
    # The misspellings are intentional test data.
    chain_counts = {
        "colouring": 48,
        "coloring": 24,
        "colorng": 12,
        "colorn": 6,
        "color": 3,
    }
    tie_counts = {"batch": 3, "catch": 6, "àatch": 6, "Étude": 3, "étude": 5}
    text = " ".join(
        word for word, n in (chain_counts | tie_counts).items() for _ in range(n)
    )
    rows = [(1, text), (2, None), (3, ""), (None, "Rare rare; four four four")]
    rows += [(4, f"LOUDLY,{'x' * 300} {'x' * 301}")] * 3 + [(5, prose(5, 60_000))]
    actual = spelling.group_variants(
        spelling.extract_words(documents(spark, rows))
    ).collect()
    expected = plain.find_spelling_variants(
        word for _, text in rows for word in plain.tokenize_words(text)
    )
    assert in_order(actual) == in_order(expected)
    by_word = {row.word: row for row in actual}
    assert by_word["color"].root == "colouring" and by_word["batch"].form == "catch"
    assert by_word["Étude"][1:] == (None, "Étude", 3, 1, None)


@pytest.mark.parametrize("small_crowd", [1, 10_000])
def test_finds_all_pairs_when_many_words_share_a_chunk(spark, as_if_large, small_crowd):
    rng = random.Random(0)
    vocabulary = [
        "".join(letters) for size in range(8) for letters in product("ab", repeat=size)
    ]
    vocabulary += [f"inter{infix}ation" for infix in vocabulary[:63]] + ["a😀b", "a😁b"]
    words = [word for word in vocabulary for _ in range(rng.choice([1, 1, 2, 5, 11]))]
    words_df = occurrences(spark, [*words, None])
    result_df = spelling.group_variants(words_df, 0, 1, small_crowd=small_crowd)
    assert in_order(result_df.collect()) == in_order(
        plain.find_spelling_variants(words, 0, 1)
    )


def test_empty_input_returns_no_words(spark):
    assert (
        spelling.group_variants(spelling.extract_words(documents(spark, []))).collect()
        == []
    )
