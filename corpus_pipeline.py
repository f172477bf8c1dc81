"""Turn raw documents into training tokens in five stages, each reading the previous one's output.

A stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels
and the benchmark. All stages but the last preserve their input columns, including extra ones.
Every stage accepts an empty table, nulls in any column, duplicate rows and texts of any length.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, size, when

from milkshed.llm import (
    boilerplate,
    bpe,
    copy_votes,
    corpus,
    decontamination,
    jaccard,
    quality,
)
from milkshed.session import get_session
from milkshed.sources.scratch import materialize_with_cleanup, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranking. Null text is ranked as empty text."""
    labels = corpus.read(spark, sf_dir, "labels")
    labels = corpus.get_training_labels(labels, "quality", corpus.LABEL_FOLD)
    return quality.filter_by_quality(docs, labels)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contain nothing else.

    Duplicates of a document do not make its lines boilerplate, so the next stage can keep one copy.
    ``n_chars`` is recomputed when the text changes. Null and empty texts pass through unchanged.
    """
    exclude_near_duplicates = partial(copy_votes.without_near_copies, docs=docs)
    cleaned_df = boilerplate.remove_boilerplate(
        docs, valid_votes=exclude_near_duplicates
    )
    is_unchanged = col("n_removed") == 0
    updated_document = col("document").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        updated_document = updated_document.withField("n_chars", length)
    document = when(is_unchanged, col("document")).otherwise(updated_document)
    filtered_df = cleaned_df.filter(is_unchanged | col("clean_text").rlike(r"\S"))
    return filtered_df.select(inline(array(document)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (the smallest id), and all texts without words."""
    return jaccard.drop_near_copies(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` and ``n_tokens`` per document. Null and empty texts have no tokens."""
    encoded_df = bpe.encode(docs, corpus.get_tokenizer_path())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""

    def apply_stages(stages: list) -> DataFrame:
        if not stages:
            return corpus.read(spark, sf_dir, "documents")
        *upstream, (_, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, apply_stages(upstream), sf_dir)
        )

    return apply_stages(STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    with scratch_scope():
        run(get_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
