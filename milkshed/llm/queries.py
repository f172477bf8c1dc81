"""Queries that run each operator, with default settings, on a full table in a corpus directory.

Outputs that would be as large as the corpus, such as token ids, are reported as digests.
"""

import hashlib
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from milkshed.llm import (
    boilerplate,
    bpe,
    conversations,
    corpus,
    decontamination,
    jaccard,
    language,
    neighbours,
    quality,
    secret_scan,
    spelling,
    toxicity,
    vector_copies,
    warc,
)
from milkshed.llm.corpus import (
    LABEL_FOLD,
    LANGUAGE_FOLD,
    is_holdout,
    read,
    get_training_labels,
)
from milkshed.llm.tasks import sizes_to_offsets
from milkshed.llm.vocabulary import CachedTokenizer
from milkshed.llm.words import to_utf8_bytes
from milkshed.sources.scratch import new_scratch_folder


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding with an id divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search(index, embeddings.filter("vec_id % 20 = 0"), k=20)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    digest_outputs = (
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        _compute_token_digests,
    )
    documents = read(spark, data_dir, "documents")
    return bpe.encode(
        documents, corpus.get_tokenizer_path(tokenizer_dir), outputs=digest_outputs
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with spans formatted as ``item:start:end``."""
    leaks_df = decontamination.find_leaks(
        read(spark, data_dir, "documents").select("doc_id", "text"),
        read(spark, data_dir, "benchmark"),
    )
    return leaks_df.selectExpr(
        "document.doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_leaks",
        f"{_format_struct_array('leaks', 'item_id', 'start', 'end')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training labels."""
    labels = get_training_labels(read(spark, data_dir, "labels"), "quality", LABEL_FOLD)
    scores = quality.score_quality(read(spark, data_dir, "documents"), labels).scores()
    return _select_predictions(scores, 0.5, "merit")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training documents."""
    documents = read(spark, data_dir, "documents")
    model = language.train(
        documents, get_training_labels(documents, "lang", LANGUAGE_FOLD)
    )
    return language.identify_languages(documents, model).select(
        "doc_id",
        is_holdout(LANGUAGE_FOLD).alias("held_out"),
        col("language").alias("lang_pred"),
        col("confidence").alias("score"),
        "family",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, and spans of all secrets."""
    secrets_df = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    secrets_df = secrets_df.selectExpr(
        "*", "filter(secrets, s -> size(s.encodings) = 0) AS plain"
    )
    return secrets_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in secret_scan.RULES
        ),
        f"sha2({_format_struct_array('plain', 'kind', 'start', 'end')}, 256) AS base_sha256",
        f"{_format_struct_array('secrets', 'kind', 'start', 'end')} AS spans",
        "is_complete",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.find_near_duplicate_groups(read(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a scratch directory and read the records back."""
    path = new_scratch_folder(spark, "warc").path
    index = warc.write_archives(read(spark, data_dir, "pages"), path, datetime.now(UTC))
    return warc.read_records(index, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in three or more sources from each document's text."""
    documents = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_boilerplate(documents).selectExpr(
        "document.doc_id", "clean_text AS text", "n_lines", "n_removed"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and locate offending sentences with a model fitted on the training labels."""
    documents = read(spark, data_dir, "documents")
    labels = get_training_labels(read(spark, data_dir, "labels"), "toxic", LABEL_FOLD)
    scored_df = toxicity.judge(documents, toxicity.train(documents, labels))
    spans_sql = _format_struct_array("sentences", "start", "end")
    return _select_predictions(
        scored_df.withColumn("offending", expr(spans_sql)), 0.7, "offending"
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation with the minimum-cost edits that give it a valid role order."""
    messages = read(spark, data_dir, "conversations")
    return conversations.repaired(conversations.plan_repairs(messages), messages)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to the more frequent spelling at edit distance one."""
    return spelling.group_variants(
        spelling.extract_words(read(spark, data_dir, "documents"))
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label at a cosine threshold of 0.98."""
    return vector_copies.find_near_duplicates(
        read(spark, data_dir, "embeddings"), within="label"
    )


def _format_struct_array(array_col: str, *fields: str) -> str:
    """Build SQL that formats a struct array as comma-separated entries of colon-separated fields."""
    field_refs = ", ".join(f"entry.{field}" for field in fields)
    return f"array_join(transform({array_col}, entry -> concat_ws(':', {field_refs})), ',')"


def _select_predictions(
    scores: DataFrame, threshold: float, detail_col: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    held_out = is_holdout(LABEL_FOLD).alias("held_out")
    return scores.select("doc_id", held_out, "score", predicted, detail_col)


def _compute_token_digests(ids: pa.ListArray, vocabulary: CachedTokenizer) -> list:
    token_counts = pc.list_value_length(ids).to_numpy().astype(np.int64)
    id_digests = _sha256_slices(
        ids.flatten().to_numpy().astype("<u4"), sizes_to_offsets(token_counts)
    )
    return [
        token_counts,
        id_digests,
        _sha256_slices(*to_utf8_bytes(vocabulary.decode(ids))),
    ]


def _sha256_slices(values: np.ndarray, offsets: np.ndarray) -> list[str]:
    return [
        hashlib.sha256(values[start:end]).hexdigest()
        for start, end in pairwise(offsets)
    ]
