import random
import re
from collections import defaultdict

import corpus_pipeline
from milkshed.llm import boilerplate, corpus, queries
from tests.llm.made_up import documents, in_order, prose


def test_removes_lines_by_distinct_site_count_not_frequency(spark, as_if_large):
    long_text = "\n".join(f"menu\nline {i}" for i in range(50_000))
    rows = [
        (1, "menu\nown line\n\n menu\r", "a"),
        (2, "menu\nhouse style\n", "b"),
        (3, "menu", "c"),
        *[(4, "house style\n\nhouse style", "b")] * 3,
        (5, "house style\nmenu", None),
        (None, "x\nmenu", "a"),
        (None, "menu\nhouse style", "c"),
        (6, None, "a"),
        (7, "", "a"),
        (8, long_text, "a"),
    ]
    cleaned_df = boilerplate.remove_boilerplate(documents(spark, rows), min_sites=3)
    assert in_order(
        cleaned_df.select("document.doc_id", *cleaned_df.columns[1:]).collect()
    ) == in_order(
        [
            (1, "own line\n", 4, 2),
            (2, "house style\n", 3, 1),
            (3, "", 1, 1),
            *[(4, "house style\n\nhouse style", 3, 0)] * 3,
            (5, "house style", 2, 1),
            (None, "x", 2, 1),
            (None, "house style", 2, 1),
            (6, None, 0, 0),
            (7, "", 0, 0),
            (8, long_text.replace("menu\n", ""), 100_000, 50_000),
        ]
    )


def test_uses_exact_counts_when_merged_sketch_estimate_is_near_threshold(spark):
    site_counts = [5, *range(290, 311), 900]
    rows = [
        (
            i,
            "\n".join(
                [str(i), *(prose(count, 5) for count in site_counts if i < count)]
            ),
            str(i),
        )
        for i in range(900)
    ]
    lines_df = boilerplate.build_line_votes(
        boilerplate.hash_lines(documents(spark, rows), "source")
    )
    crawls = lines_df.where("doc_key.doc_id < 200"), lines_df.where(
        "doc_key.doc_id >= 100"
    )
    sketches = boilerplate.merge_sketches(
        *(boilerplate.build_site_sketches(df, 7) for df in crawls)
    )
    actual = boilerplate.find_boilerplate_lines(
        lines_df, sketches, min_sites=300, bits=7
    ).collect()
    assert sorted(row.sites for row in actual if row.is_exact) == list(range(300, 311))
    assert [600 < row.sites < 1200 for row in actual if not row.is_exact] == [True]


def test_removes_footer_regardless_of_page_or_footer_length(spark):
    footer = "\n".join(prose(900 + i, 12) for i in range(5))
    pages = {i: prose(i, 30 if i < 20 else 200) for i in range(40)}
    rows = [(i, f"{page}\n{footer}", f"site {i % 20}") for i, page in pages.items()]
    rows += [
        (40 + repeats, "\n".join([footer] * repeats), "site 0") for repeats in (1, 40)
    ]
    cleaned_df = boilerplate.remove_boilerplate(documents(spark, rows))
    empty_pages = {41: "", 80: ""}
    assert (
        dict(cleaned_df.select("document.doc_id", "clean_text").collect())
        == pages | empty_pages
    )
    stripped_df = corpus_pipeline.strip_boilerplate(spark, documents(spark, rows), "")
    assert dict(stripped_df.select("doc_id", "text").collect()) == pages


def test_matches_reference_site_count(spark):
    rng = random.Random(0)
    sites_by_text = defaultdict(set)
    sites_by_line = defaultdict(set)
    lines = [prose(i, 1 + i % 70) for i in range(300)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(200)]
    rows = [(i, rng.choice(texts), f"site {rng.randrange(12)}") for i in range(400)]
    for _, text, site in rows:
        sites_by_text[text].add(site)
    for text, sites in sites_by_text.items():
        for line in text.split("\n"):
            sites_by_line[line].add(min(sites))
    cleaned_df = boilerplate.remove_boilerplate(documents(spark, rows))
    assert dict(cleaned_df.select("document.doc_id", "clean_text").collect()) == {
        doc_id: "\n".join(
            line for line in text.split("\n") if len(sites_by_line[line]) < 3
        )
        for doc_id, text, _ in rows
    }


def test_preserves_original_when_copies_are_below_dedup_threshold(spark):
    original = "\n".join(prose(i, 3 + 8 * i) for i in range(10))
    rows = []
    for i in range(20):
        # Build a synthetic copy by changing every 28th word.
        words = enumerate(original.split(" "))
        rows.append(
            (i, " ".join(word + "x" * (pos % 28 == i) for pos, word in words), str(i))
        )
    docs_df = documents(spark, [*rows, (99, original, "author")])
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs_df, "")
    assert stripped_df.where("doc_id = 99").first().text == original


def test_removes_shared_line_from_three_source_corpus(spark):
    pages = {i: prose(i, 40) for i in range(3)}
    rows = [(i, f"{page}\n{prose(9, 5)}", f"site {i}") for i, page in pages.items()]
    cleaned_df = boilerplate.remove_boilerplate(documents(spark, rows))
    assert dict(cleaned_df.select("document.doc_id", "clean_text").collect()) == pages


def test_empty_input_returns_no_rows(spark):
    assert boilerplate.remove_boilerplate(documents(spark, [])).collect() == []


def test_query_plans_have_no_python_udfs_or_rdds(spark, data_dir, monkeypatch, capsys):
    write_property = type(spark.range(0)).write

    def explain_and_get_writer(df):
        df.explain()
        return write_property.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_get_writer))
    queries.boilerplate_removal(spark, data_dir).explain()
    docs_df = corpus.read(spark, data_dir, "documents")
    corpus_pipeline.strip_boilerplate(spark, docs_df, data_dir).explain()
    plans = capsys.readouterr().out
    assert "partial_hll_sketch_agg" in plans and not re.search(
        "Python|Arrow|Pandas|RDD", plans
    )
