"""Test the quality, language and toxicity classifiers for held-out accuracy and edge cases."""

import math
import zlib
from collections import Counter
from functools import cache
from itertools import combinations
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from milkshed.llm import language, quality, queries, toxicity
from milkshed.llm.learning import SampleLimits, sample_labelled_texts, minimise
from milkshed.llm.words import hash_strings
from tests.llm.made_up import documents, in_order, labels, prose

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " 12 ?!\n"),
    (None, prose(1, 60)),
    *[(-4, prose(2, 60))] * 2,
]
DIALECTS = {
    "da": "ska lø mi nu ra te".split(),
    "sv": "ska lö mi nu ra tä".split(),
    "no": "ska lø mi nu rå kj".split(),
    "es": "ción ña que do es la".split(),
    "xx": "жи ва ко ну ле".split(),
}


def junk(seed, words):
    return " ".join(f"{word.upper()}$$" for word in prose(seed, words).split())


def held_out_accuracy(rows, true_labels, column, divisor, remainder):
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % divisor == remainder
        )
        assert 0 <= row.score <= 1
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    return mean(row[column] == true_labels[row.doc_id] for row in held_out_rows)


def test_minimise_matches_closed_form_ridge_solution():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 6)) * [1, 2, 5, 10, 20, 50]
    y = rng.normal(size=40)
    weights = minimise(
        lambda w: (np.sum((x @ w - y) ** 2) / 2, (x @ w - y) @ x), np.zeros(6), 2.0
    )
    assert weights == pytest.approx(
        np.linalg.solve(x.T @ x + 2 * np.eye(6), y @ x), abs=1e-6
    )


def test_sampling_respects_limits_and_keeps_rare_labels(spark):
    docs_df = documents(
        spark, [(i, "x" * (100 if i % 2 else 10)) for i in range(1000)] * 2
    )
    labels_df = labels(
        spark, [(i, 2 if i == 0 else i % 2) for i in range(1000)] * 2 + [(5, None)]
    )
    texts, sampled_labels = sample_labelled_texts(
        docs_df, labels_df, SampleLimits(rows=60, characters=1500)
    )
    assert np.bincount(sampled_labels).tolist() == [20, 5, 1]
    assert sum(map(len, texts.to_pylist())) <= 1500


def test_pairwise_ranker_orders_three_quality_grades():
    texts = [
        f"{prose(i, 90 - 40 * (i % 3))} {junk(i, 1 + 40 * (i % 3))}" for i in range(120)
    ]
    pairs = quality.sample_preference_pairs(2 - np.arange(60) % 3)
    ranker = quality.fit_ranker(quality.features(pa.array(texts[:60])), pairs)
    scores = ranker.merits(pa.array(texts[60:]))
    best, middle, worst = scores.reshape(-1, 3).T
    assert best.min() > middle.max() and middle.min() > worst.max()


def test_quality_filter_uses_quantile_threshold_and_scores_edge_cases(spark):
    rows = [(i, (prose if i % 4 else junk)(i, 20 + i)) for i in range(193)]
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS, (500, prose(5, 300_000))])
    labels_df = labels(
        spark, [(i, int(i % 4 > 0)) for i in range(100)] + [(150, None), (None, 1)]
    )
    result = quality.score_quality(docs_df, labels_df)
    scores = result.scores().collect()
    assert len(scores) == 200 and all(0 <= row.score <= 1 for row in scores)
    filtered_df = result.keep(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert in_order(
        quality.filter_by_quality(docs_df, labels_df).collect()
    ) == in_order(filtered_df.collect())
    assert {
        row.doc_id
        for row in filtered_df.filter("doc_id >= 0").select("doc_id").collect()
    } == {
        *(i for i in range(193) if i % 4),
        500,
    }
    strict_scores_df = quality.score_quality(
        docs_df, labels_df, reject_share=0.6
    ).scores()
    assert 115 <= strict_scores_df.filter("score < 0.5").count() <= 120


def test_distinguishes_similar_languages_within_family(spark):
    codes = list(DIALECTS) * 40
    rows = [(i, prose(i, 40, DIALECTS[code])) for i, code in enumerate(codes)]
    mostly_spanish = (
        f"{prose(1, 20_000, DIALECTS['sv'])} {prose(1, 200_000, DIALECTS['es'])}"
    )
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS, (500, mostly_spanish)])
    labels_df = labels(
        spark, [*enumerate(codes[:100]), (-1, "zz"), (150, None)], "string"
    )
    predictions = language.identify_languages(
        docs_df, language.train(docs_df, labels_df)
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == 207 and all(
        0 <= row.confidence <= 1 for row in predictions
    )
    assert [by_id[i].language for i in range(100, 200)] == codes[100:]
    assert [by_id[i].family for i in range(5)] == [
        *["germanic"] * 3,
        "romance",
        "other",
    ]
    assert [by_id[i].language for i in (-1, -2, -3, 500)] == ["und", "und", "und", "es"]


def test_locates_toxic_sentences_from_document_labels(spark):
    # Nonsense words are used as synthetic insults.
    insults = ["You zorgflub", "What a “Qwixbrat” indeed", "ZORGFLUBS all"]
    prefixes = [f"é {prose(i, 40 if i < 199 else 200_000)}. " for i in range(200)]
    rows = [
        (i, f"{prefixes[i]}{insults[i % 3] * (i % 2)}! {prose(-i, 9)}")
        for i in range(200)
    ]
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS, (500, prose(7, 200_000))])
    model = toxicity.train(
        docs_df, labels(spark, [*((i, i % 2) for i in range(120)), (130, None)])
    )
    predictions = toxicity.judge(docs_df, model).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == 207 and by_id[500].score < 0.5
    assert [by_id[i].score for i in (-1, -2, -3)] == [0, 0, 0]
    for i, text in rows[120:]:
        assert (by_id[i].score >= 0.7) == i % 2
        assert [text[span.start : span.end] for span in by_id[i].sentences] == [
            insults[i % 3]
        ] * (i % 2)


def test_learns_toxic_term_that_only_cooccurs_with_another():
    # Nonsense words are used as synthetic insults.
    suffixes = ["You zorgflub. Such a qwixbrat", *[""] * 4, "You zorgflub", *[""] * 4]
    texts = pa.array([f"{prose(i, 40)}. {suffixes[i % 10]}" for i in range(200)])
    model = toxicity.fit_model(texts, np.arange(200) % 5 == 0)
    scores, _ = model.judge(
        pa.array(["Such a qwixbrat", "You zorgflub", prose(999, 400)])
    )
    assert scores[:2].min() >= 0.7 and scores[2] < 0.5


def test_duplicate_toxic_texts_do_not_make_benign_words_toxic():
    # A nonsense word is used as a synthetic insult.
    texts = [f"{prose(i, 40)}. {'You zorgflub' * (i % 5 == 0)}" for i in range(200)]
    texts += ["Good evening neighbours. You zorgflub"] * 50
    model = toxicity.fit_model(
        pa.array(texts), np.array(["zorgflub" in text for text in texts])
    )
    scores, _ = model.judge(pa.array(["Good evening neighbours", "You zorgflub"]))
    assert scores[0] == 0 and scores[1] >= 0.7


def test_ranker_minimises_reference_pairwise_loss():
    texts = pa.array(f"{prose(i, 60 - i)} {junk(i, 1 + i)}" for i in range(50))
    features = quality.features(texts)
    grades = np.random.default_rng(0).integers(3, size=50)
    pairs = quality.sample_preference_pairs(grades)
    assert all(grades[winner] > grades[loser] for winner, loser in pairs)

    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    ridge = quality.L2_PENALTY * np.eye(features.shape[1])
    optimum = np.zeros(features.shape[1])
    for _ in range(30):
        error_probs = 1 / (1 + np.exp(differences @ optimum))
        hessian = (differences.T * error_probs * (1 - error_probs)) @ differences / len(
            pairs
        ) + ridge
        optimum += np.linalg.solve(
            hessian, error_probs @ differences / len(pairs) - ridge @ optimum
        )

    def loss(weights):
        losses = (math.log1p(math.exp(-margin)) for margin in differences @ weights)
        return mean(losses) + weights @ ridge @ weights / 2

    assert loss(quality.fit_ranker(features, pairs).weights) == pytest.approx(
        loss(optimum), abs=1e-3
    )


def test_one_vs_one_voting_picks_most_wins_and_breaks_ties_by_min_margin():
    rng = np.random.default_rng(0)
    codes = ["da", "is", "no", "sv"]
    margins = rng.integers(-2, 3, size=(500, 6)) / 4
    predictions, _ = language.LanguageFamily(np.array(codes), np.eye(6)).choose(margins)
    for code, row in zip(predictions, margins):
        margins_by_lang = {lang: [] for lang in codes}
        for (first, second), margin in zip(combinations(codes, 2), row):
            margins_by_lang[first].append(margin)
            margins_by_lang[second].append(-margin)
        assert code == max(
            codes,
            key=lambda lang: (
                sum(x > 0 for x in margins_by_lang[lang]),
                min(margins_by_lang[lang]),
            ),
        )


def test_toxicity_score_is_noisy_or_of_sentence_scores():
    weights = {"ka": 2.0, "lomi": 5.5, "te": 0.5}
    bias = -4.0
    feature_hashes = hash_strings(pa.array(f"<{word}>" for word in weights))
    model = toxicity.ToxicityModel(
        feature_hashes, np.array(list(weights.values())), bias
    )
    texts = [prose(i, 3 * i) for i in range(80)]
    for text, score in zip(texts, model.judge(pa.array(texts))[0]):
        matched_words = [
            set(sentence.split()) & set(weights) for sentence in text.split(".")
        ]
        logits = [
            bias + sum(map(weights.get, words)) for words in matched_words if words
        ]
        assert score == pytest.approx(
            1 - math.prod(1 / (1 + math.exp(x)) for x in logits)
        )


@pytest.mark.parametrize(
    "rows, marks", [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS[:2], [(-1, 1)])]
)
def test_all_documents_pass_without_usable_training_data(spark, rows, marks):
    docs_df = documents(spark, rows)
    labels_df = labels(spark, marks)
    assert quality.score_quality(docs_df, labels_df).keep(docs_df).count() == len(rows)
    toxicity_df = toxicity.judge(docs_df, toxicity.train(docs_df, labels_df))
    assert [row.score for row in toxicity_df.collect()] == [0] * len(rows)
    languages_df = language.identify_languages(
        docs_df, language.train(docs_df, labels_df)
    )
    assert [row.language for row in languages_df.collect()] == ["und"] * len(rows)


@pytest.fixture(scope="module")
def shared_rows(spark, data_dir):
    return cache(lambda query: query(spark, data_dir).collect())


@pytest.mark.parametrize(
    "query, column, least",
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_accuracy_on_shared_dataset(shared_rows, table, query, column, least):
    rows = shared_rows(query)
    true_labels = {row["doc_id"]: row[column] for row in table("labels")}
    assert len(rows) == len(table("documents"))
    assert held_out_accuracy(rows, true_labels, "predicted", 3, 1) >= least


def test_recall_and_precision_on_held_out_toxic_documents(shared_rows, table):
    true_labels = {row["doc_id"]: row["toxic"] for row in table("labels")}
    held_out = (row for row in shared_rows(queries.toxicity_scores) if row.held_out)
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in held_out
    )
    assert confusion[1, 1] >= 0.75 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[0, 1])


def test_held_out_language_accuracy_on_shared_dataset(shared_rows, table):
    rows = shared_rows(queries.document_languages)
    true_labels = {row["doc_id"]: row["lang"] for row in table("documents")}
    assert len(rows) == len(true_labels)
    assert held_out_accuracy(rows, true_labels, "lang_pred", 4, 2) >= 0.99


def test_held_out_labels_do_not_affect_scores(spark, shared_rows, table, tmp_path):
    tables = {name: table(name) for name in ("documents", "labels")}
    for row in tables["labels"]:
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1:
            row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    for row in tables["documents"]:
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2:
            row.update(lang="xx")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    for query in (
        queries.quality_scores,
        queries.toxicity_scores,
        queries.document_languages,
    ):
        scores = {
            row.doc_id: row.score for row in query(spark, str(tmp_path)).collect()
        }
        assert scores == pytest.approx(
            {row.doc_id: row.score for row in shared_rows(query)}
        )
