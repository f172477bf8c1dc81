import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milkshed.llm import decontamination, queries
from milkshed.llm.cgk import find_closest_substring
from milkshed.llm.decontamination import LeakRule, LeakMatcher, Passage
from tests.llm.made_up import documents, in_order, prose, with_conflicting_columns


def edit_distance(pattern, text, anywhere=False):
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def add_typos(text, n_edits, seed):
    """Add synthetic typos by randomly substituting, deleting or inserting characters."""
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos, (removed, added) = rng.randrange(len(text)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        text = (
            text[:pos] + rng.choice("abcdefghijklmnop") * added + text[pos + removed :]
        )
    return text


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id bigint, text string").coalesce(1)
    )


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=2, max_size=20), st.text("abc", max_size=40))
def test_bit_parallel_search_matches_dynamic_programming(pattern, text):
    distance, start, end = find_closest_substring(pattern, text)
    assert (
        distance
        == edit_distance(pattern, text, anywhere=True)
        == edit_distance(pattern, text[start:end])
    )


def test_meets_target_recall_up_to_max_edit_rate():
    items = [prose(i, 6 + 3 * i) for i in range(40)]
    matcher = LeakMatcher(
        [Passage(i, None, text) for i, text in enumerate(items)], LeakRule()
    )

    def measure_recall(edit_rate):
        injected = [(i % 40, items[i % 40]) for i in range(400)]
        texts = [
            prose(100 + i, 30)
            + add_typos(item, int(len(item) * edit_rate), i)
            + prose(i, 3)
            for i, (_, item) in enumerate(injected)
        ]
        leaks_per_doc = matcher.leaks(pa.array(texts)).to_pylist()
        matched_ids = [{leak["item_id"] for leak in leaks} for leaks in leaks_per_doc]
        return (
            sum(item_id in ids for (item_id, _), ids in zip(injected, matched_ids))
            / 400
        )

    assert measure_recall(0) == 1
    assert measure_recall(0.05) >= 0.9
    assert measure_recall(0.1) >= 0.9
    assert measure_recall(0.25) == 0


def test_detects_reworded_and_truncated_items():
    items = [prose(i, 30 + i) for i in range(20)]
    matcher = LeakMatcher(
        [Passage(i, None, text) for i, text in enumerate(items)], LeakRule()
    )
    # Both perturbations are synthetic.
    reworded = [re.sub(r" \w{6} ", " zzzzzz ", item, count=2) for item in items]
    truncated = [item[: len(item) - len(item) // 10] for item in items]
    for copies in (reworded, truncated):
        leaks = matcher.leaks(
            pa.array(f"{prose(99, 9)} {copy} {prose(98, 9)}" for copy in copies)
        )
        assert sum(map(bool, leaks.to_pylist())) >= 0.9 * len(items)


@pytest.mark.parametrize("stretches", [1, 2, 3])
@pytest.mark.parametrize("cut, added", [(1, 0), (0, 1), (1, 1)])
def test_meets_target_recall_with_deleted_or_inserted_spans(stretches, cut, added):
    rng, texts = random.Random(stretches), []
    items = [prose(i, 5 + 2 * i) for i in range(30)]
    for i in range(300):
        # Apply synthetic span edits at random positions.
        copy = items[i % 30]
        span_length = len(items[i % 30]) // 10 // stretches
        for _ in range(stretches):
            pos = rng.randrange(len(copy) - span_length)
            insertion = prose(rng.random(), 40)[:span_length]
            copy = copy[:pos] + insertion * added + copy[pos + span_length * cut :]
        texts.append(f"{prose(500 + i, 4)} {copy} {prose(900 + i, 2)}")
    matcher = LeakMatcher(
        [Passage(i, None, text) for i, text in enumerate(items)], LeakRule()
    )
    assert sum(map(bool, matcher.leaks(pa.array(texts)).to_pylist())) >= 0.9 * len(
        texts
    )


def test_leaks_are_within_edit_distance_threshold():
    items = [prose(i, 5 + i) for i in range(8)]
    texts = [
        f"{prose(50 + i, 2)} {add_typos(items[i % 8], i % 7, i)} {prose(90 + i, 2)}"
        for i in range(56)
    ]
    expected = {
        (row, item_id, distance)
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := edit_distance(item, " ".join(text.split()), anywhere=True))
        <= len(item) // 10
    }
    matcher = LeakMatcher(
        [Passage(i, None, text) for i, text in enumerate(items)], LeakRule()
    )
    indexed_leaks = enumerate(matcher.leaks(pa.array(texts)).to_pylist())
    actual = {
        (row, leak["item_id"], leak["edits"])
        for row, leaks in indexed_leaks
        for leak in leaks
    }
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 20


def test_too_short_item_is_logged_and_drops_no_documents(spark, caplog):
    docs_df = documents(spark, [(1, "the first text"), (2, "so what is tha capital?")])
    items_df = benchmark(spark, [(1, "the"), (2, "What is the capital")])
    assert [
        row.doc_id
        for row in decontamination.drop_contaminated(docs_df, items_df).collect()
    ] == [1]
    assert "'the', is too short" in caplog.text


def test_short_items_match_on_word_boundaries_allowing_edits():
    items = [Passage(1, None, "capital of peru"), Passage(2, None, "(2 + 2)?")]
    texts = ["é  Capital \t of PERU.", "capital of perugia", "xcapital of peru"]
    texts += ["capital ", "of peru", "is(2 + 2)?4"]
    leaks_per_doc = LeakMatcher(items, LeakRule()).leaks(pa.array(texts)).to_pylist()
    spans = [
        [(leak["item_id"], leak["start"], leak["end"]) for leak in leaks]
        for leaks in leaks_per_doc
    ]
    assert spans == [[(1, 3, 20)], [], [(1, 0, 16)], [], [], [(2, 2, 10)]]


def test_locates_leaks_in_edge_cases_regardless_of_index_shard_count(spark):
    question = prose(1, 20)
    answer = prose(2, 12)
    other = prose(3, 30)
    items = [
        (1, f"{question}\n{answer}"),
        (2, other),
        (2, other),
        (3, None),
        (4, ""),
        (5, "ka"),
    ]
    unnormalised = other.upper().replace(" ", " \t ")
    filler = prose(4, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"é  😀 {unnormalised}!"),
        (None, f"{question} {answer}"),
    ]
    rows += [(4, f"{filler} {question}")] * 2 + [
        (5, other[:100]),
        (6, other[100:]),
        (7, "ka"),
    ]
    end = len(filler) + 1 + len(question)
    expected = {
        3: [(2, None, 0, 5, 5 + len(unnormalised))],
        None: [(1, None, 0, 0, len(items[0][1]))],
        4: [(1, 1, 0, len(filler) + 1, end)],
    }
    for doc_id, text in dict(rows).items():
        short_item_leaks = [
            (5, None, 0, *match.span())
            for match in re.finditer(r"(?i)\bka\b", text or "")
        ]
        expected[doc_id] = in_order(expected.get(doc_id, []) + short_item_leaks)
    for indexed_characters in (10_000, 150):
        leaks_df = decontamination.find_leaks(
            documents(spark, rows),
            benchmark(spark, items),
            indexed_characters=indexed_characters,
        ).selectExpr("document.doc_id", "leaks")
        assert in_order(
            (doc_id, in_order(leaks)) for doc_id, leaks in leaks_df.collect()
        ) == in_order((doc_id, expected.get(doc_id, [])) for doc_id, _ in rows)


def test_handles_empty_benchmark_or_documents(spark):
    docs_df = documents(spark, [(1, prose(1, 30))])
    items = [(1, prose(1, 30))]
    assert (
        decontamination.drop_contaminated(docs_df, benchmark(spark, [])).collect()
        == docs_df.collect()
    )
    assert not decontamination.find_leaks(
        documents(spark, []), benchmark(spark, items)
    ).collect()


def test_contamination_matches_substring_search_on_shared_dataset(
    spark, data_dir, table
):
    items = [row["text"].lower() for row in table("benchmark")]
    expected = [
        (row["doc_id"], any(item in row["text"].lower() for item in items))
        for row in table("documents")
    ]
    actual_df = queries.benchmark_leaks(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert in_order(actual_df.collect()) == in_order(expected)
    assert any(is_contaminated for _, is_contaminated in expected)
