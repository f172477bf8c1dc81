"""Byte-pair encoding of texts of any length, by chunking and recursive merging.

A text is halved until its chunks are short enough. The chunks are distributed across the cluster
and encoded independently. A boundary may fall anywhere, even inside a word, so the tokens next to
it can be wrong. Adjacent halves are therefore merged by re-encoding a window around the boundary,
and the window doubles until both of its ends match the existing tokens. The result is identical to
encoding the whole text at once. A short text is a single chunk and is not shuffled.
"""

import unicodedata
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from milkshed.llm.tasks import sizes_to_offsets, to_list_array, map_texts, share
from milkshed.llm.vocabulary import CachedTokenizer
from milkshed.llm.words import to_python_strings
from milkshed.skew import repartition_for_compute
from milkshed.workers import map_batches

MAX_CHUNK_CHARS = 32_768
INITIAL_WINDOW_CHARS = 64
# Number of unchanged tokens a window must share with a half for the two to count as matching.
MIN_MATCHING_TOKENS = 8
ENCODE_BATCH_BYTES = 4 << 20
DECODE_BATCH_ROWS = 256

# The DDL of the output columns, and a function that computes them from a batch of token ids.
Outputs = tuple[str, Callable[[pa.ListArray, CachedTokenizer], Sequence]]
TOKEN_IDS: Outputs = "token_ids array<int>", lambda ids, tokenizer: [ids]


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = MAX_CHUNK_CHARS,
    outputs: Outputs = TOKEN_IDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, encoded with a ``tokenizers`` JSON file.

    Custom ``outputs`` are computed from the ids in the same task. Null and empty texts have no
    tokens. Every input row produces one output row, even if it has a null id or is a duplicate.
    """
    tokenizer = share(docs.sparkSession, CachedTokenizer(tokenizer_path))
    output_ddl, compute_outputs = outputs

    def encode_short_texts(texts):
        return compute_outputs(tokenizer.value.encode(texts), tokenizer.value)

    def encode_chunks(texts):
        return [texts, tokenizer.value.encode(texts)]

    def merge_chunks(batch, arrow_schema):
        for doc_id, copies, chunks in zip(*batch.columns):
            _, chunk_texts, ids = chunks.values.flatten()
            chunk_ids = list(ids.to_numpy(zero_copy_only=False))
            merged_ids = merge_chunk_tokens(
                to_python_strings(chunk_texts), chunk_ids, tokenizer.value.encode_text
            )
            results = compute_outputs(
                to_list_array(merged_ids, [0, len(merged_ids)]), tokenizer.value
            )
            row = pa.record_batch([[doc_id.as_py()], *results], schema=arrow_schema)
            yield from [row] * copies.as_py()

    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    chunks = _split_into_chunks(texts.filter(is_long), leaf_chars)
    encoded = map_texts(
        chunks, encode_chunks, "part string, ids array<int>", ENCODE_BATCH_BYTES
    )
    # Each group is a single document, which already fit in one input row.
    chunks_by_doc = encoded.groupBy("doc_id", "content", "copies").agg(
        sort_array(collect_list(struct("start", "part", "ids"))).alias("leaves")
    )
    short_df = map_texts(
        texts.filter(~is_long), encode_short_texts, output_ddl, ENCODE_BATCH_BYTES
    )
    long_df = map_batches(
        chunks_by_doc.select("doc_id", "copies", "leaves"),
        merge_chunks,
        short_df.schema,
    )
    return short_df.unionByName(long_df)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and its ``token_ids`` decoded to ``text``.

    Special tokens are included. Null and empty id arrays both decode to the empty string.
    """
    tokenizer = share(encoded.sparkSession, CachedTokenizer(tokenizer_path))
    rows = encoded.selectExpr("doc_id", "coalesce(token_ids, array()) AS token_ids")

    def decode_batch(batch, arrow_schema):
        for offset in range(0, len(batch), DECODE_BATCH_ROWS):
            doc_ids, ids = batch[offset : offset + DECODE_BATCH_ROWS].columns
            yield pa.record_batch(
                [doc_ids, tokenizer.value.decode(ids)], schema=arrow_schema
            )

    schema = rows.select("doc_id").schema.toNullable().add("text", "string")
    return map_batches(rows, decode_batch, schema)


def find_chunk_boundaries(text: str, leaf_chars: int) -> list[int]:
    """Return the start offset of each chunk of ``text``, followed by its end offset.

    No boundary falls before a combining mark, since normalisation can move marks any distance.
    """
    num_chunks = 1 << (max(len(text) - 1, 0) // leaf_chars).bit_length()
    boundaries = [0]
    for chunk_no in range(1, num_chunks + 1):
        boundary = max(len(text) * chunk_no // num_chunks, boundaries[-1])
        while boundary < len(text) and unicodedata.category(text[boundary]).startswith(
            "M"
        ):
            boundary += 1
        boundaries.append(boundary)
    return sorted(set(boundaries))


def merge_chunk_tokens(
    chunks: Sequence[str],
    chunk_ids: Sequence[np.ndarray],
    encode_text: Callable[[str], list[int]],
) -> np.ndarray:
    """Merge the token ids of separately encoded ``chunks`` into the ids of the full text."""
    text = "".join(chunks)
    offsets = sizes_to_offsets([len(chunk) for chunk in chunks]).tolist()

    def merge_range(first: int, stop: int) -> np.ndarray:
        if stop - first == 1:
            return chunk_ids[first]
        middle = (first + stop) // 2
        left = merge_range(first, middle)
        right = merge_range(middle, stop)
        start = offsets[first]
        boundary = offsets[middle]
        end = offsets[stop]
        radius = INITIAL_WINDOW_CHARS
        while True:
            low = max(start, boundary - radius)
            high = min(end, boundary + radius)
            left_edge = encode_text(text[low:boundary])
            right_edge = encode_text(text[boundary:high])
            window = encode_text(text[low:high])
            if (low == start or _edge_tokens_match(left, left_edge, window)) and (
                high == end
                or _edge_tokens_match(right[::-1], right_edge[::-1], window[::-1])
            ):
                return _splice(left, left_edge, window, right_edge, right)
            radius *= 2

    return merge_range(0, len(chunks))


def _edge_tokens_match(ids: np.ndarray, edge: list[int], window: list[int]) -> bool:
    """Check that ``ids`` and ``edge`` have the same suffix.

    The suffix starts ``MIN_MATCHING_TOKENS`` tokens before ``window`` diverges from ``edge``.
    """
    start = _common_prefix_length(edge, window) - MIN_MATCHING_TOKENS
    return start >= 0 and ids[start - len(edge) :].tolist() == edge[start:]


def _splice(left, left_edge, window, right_edge, right) -> np.ndarray:
    """Concatenate two halves, replacing the boundary tokens that differ in the window."""
    prefix_len = _common_prefix_length(left_edge, window)
    suffix_len = _common_prefix_length(right_edge[::-1], window[prefix_len:][::-1])
    replacement = np.array(window[prefix_len : len(window) - suffix_len], np.int32)
    prefix = left[: len(left) - len(left_edge) + prefix_len]
    suffix = right[len(right_edge) - suffix_len :]
    return np.concatenate([prefix, replacement, suffix])


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _split_into_chunks(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Return one row per chunk, repartitioned across tasks.

    Chunks of duplicate rows are deduplicated and counted in ``copies``.
    """
    keyed = texts.select("doc_id", sha2("text", 256).alias("content"), "text")

    def split_batch(batch, arrow_schema):
        for i, scalar in enumerate(batch["text"]):
            boundaries = find_chunk_boundaries(text := scalar.as_py(), leaf_chars)
            chunk_texts = [text[start:end] for start, end in pairwise(boundaries)]
            doc_keys = batch.drop_columns("text").take([i] * len(chunk_texts))
            yield pa.record_batch(
                [*doc_keys.columns, chunk_texts, boundaries[:-1]], schema=arrow_schema
            )

    schema = StructType([*keyed.schema.toNullable()]).add("start", "integer")
    chunks = repartition_for_compute(
        map_batches(keyed, split_batch, schema), ["doc_id", "content", "start"]
    )
    return chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))
