import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from milkshed.llm import corpus
from milkshed.sources.scratch import materialize
from tests.llm.made_up import documents, in_order, prose

FOOTER, ITEM = prose(900, 8), prose(901, 30)


def write_corpus(spark, output_dir, rows, labels, benchmark_items):
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {i: prose(i, 8 + 5 * i) for i in range(40)} | {40: prose(40, 100_000)}
    rows = [(i, f"{text}\n{FOOTER}", f"site {i}") for i, text in clean_texts.items()]
    rows += [(100 + i, "BUY!! NOW$$ " * (4 + 4 * i), "spam") for i in range(20)]
    rows += [
        rows[3],
        (200, FOOTER, "a"),
        (201, f"{clean_texts[30]} ka", "b"),
        (None, prose(7, 99), None),
    ]
    rows += [(202, f"{prose(202, 50)} {ITEM}", "c"), (203, None, None), (205, "", None)]
    labels = [(i, 1) for i in range(40)] + [
        (i, 0) for i in (*range(100, 115), 203, 205)
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, labels + [(201, None)], [(1, ITEM), (2, None)]
    )

    docs = corpus.read(spark, corpus_dir, "documents")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids.append(sorted(row.doc_id for row in dropped_df.collect()))
        docs = output_df
    assert dropped_ids == [[*range(100, 120), 203, 205], [200], [3, 201], [202]]

    clean_texts[None] = prose(7, 99)
    assert docs.filter("n_chars != length(text) OR document != 'extra'").isEmpty()
    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path())
    token_ids = {
        key: tokenizer.encode(text, add_special_tokens=False).ids
        for key, text in clean_texts.items()
    }
    tokens_df = corpus_pipeline.tokenize(spark, docs, corpus_dir)
    assert in_order(tokens_df.collect()) == in_order(
        (key, x, len(x)) for key, x in token_ids.items()
    )


def test_deduplication_across_sources_keeps_one_intact_document_per_cluster(spark):
    exact_text, near_text = (
        "\n".join(prose(seed + i, 4 + 9 * i) for i in range(8)) for seed in (10, 20)
    )
    unique_texts = {100 + i: prose(100 + i, 60) for i in range(20)}
    unique_texts[99] = f"{prose(99, 60)}\n{near_text.splitlines()[3]}"
    texts = {i: exact_text for i in range(20)} | {200: near_text} | unique_texts
    for i in range(1, 20):
        # Each synthetic near-duplicate differs from the original by one word.
        words = near_text.split(" ")
        words[14 * i] += "x"
        texts[200 + i] = " ".join(words)
    rows = [
        (key, f"{text}\n{FOOTER}", f"site {key % 20}") for key, text in texts.items()
    ]
    stripped_df = materialize(
        corpus_pipeline.strip_boilerplate(spark, documents(spark, rows), "")
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, stripped_df, ""
    ).select("doc_id", "text")
    assert in_order(deduplicated_df.collect()) == in_order(
        ({0: exact_text, 200: near_text} | unique_texts).items()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (None, None)]])
def test_corpus_without_words_or_labels_passes_through(spark, tmp_path, rows):
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [], []))
    assert in_order(tokens_df.collect()) == in_order((key, [], 0) for key, _ in rows)
