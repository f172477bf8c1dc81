import hashlib
import struct
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milkshed.llm import bpe, queries
from milkshed.llm.vocabulary import CachedTokenizer
from tests.llm.made_up import documents, in_order, prose

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *(
        "a",
        "the",
        "Ing",
        " ",
        "  ",
        "\n",
        "\t",
        "'s",
        "'",
        "ll",
        "!",
        "?!",
        "7",
        "20",
        "\x00",
    ),
    *("<|endoftext|>", "<|", "é", "̖", "ᄀ", "ᅡ", "ᆨ", "Σ", "İ"),
    *(" ", " ", "中", "\U0001f600", "\x01", "\x1c", "\x85"),
]
FRAGMENT_RUNS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 40, 301]))
)
load_reference_tokenizer = cache(lambda path: Tokenizer.from_file(str(path)))
load_vocabulary = cache(CachedTokenizer)


def reference_token_ids(path, text):
    return (
        load_reference_tokenizer(path).encode(text or "", add_special_tokens=False).ids
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200, deadline=None)
@given(runs=FRAGMENT_RUNS_STRATEGY, leaf_chars=st.sampled_from([7, 100, 333]))
def test_merged_chunk_tokens_match_whole_text_encoding(
    tokenizer_dir, name, runs, leaf_chars
):
    text = "".join(fragment * n for fragment, n in runs) or "x"
    tokenizer = load_vocabulary(tokenizer_dir / name)
    chunks = [
        text[start:end]
        for start, end in pairwise(bpe.find_chunk_boundaries(text, leaf_chars))
    ]
    chunk_ids = list(tokenizer.encode(pa.array(chunks)).to_numpy(zero_copy_only=False))
    merged_ids = bpe.merge_chunk_tokens(chunks, chunk_ids, tokenizer.encode_text)
    assert merged_ids.tolist() == reference_token_ids(tokenizer_dir / name, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_on_edge_cases(spark, tokenizer_dir, name):
    path = tokenizer_dir / name
    long_word = prose(1, 9000).replace(" ", "").replace(".", "")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "It's <|endoftext|>!"),
        (5, prose(2, 100_000)),
    ]
    rows += [
        (6, long_word),
        (6, long_word),
        (6, long_word[::-1]),
        (None, "a" * 5001),
        (7, " " * 3000),
    ]
    encoded_df = bpe.encode(documents(spark, rows), path, leaf_chars=1000)
    expected = [(doc_id, reference_token_ids(path, text)) for doc_id, text in rows]
    assert in_order(encoded_df.collect()) == in_order(expected)
    with_null_df = spark.createDataFrame([*expected, (8, None)], encoded_df.schema)
    assert in_order(bpe.decode(with_null_df, path).collect()) == in_order(
        (doc_id, load_reference_tokenizer(path).decode(ids, False))
        for doc_id, ids in [*expected, (8, [])]
    )


def test_empty_input_returns_no_tokens(spark, tokenizer_dir):
    assert (
        bpe.encode(documents(spark, []), tokenizer_dir / TOKENIZER_FILES[0]).collect()
        == []
    )


def test_round_trip_digests_match_reference_on_shared_dataset(
    spark, data_dir, table, tokenizer_dir
):
    def compute_digests(row):
        ids = reference_token_ids(tokenizer_dir / TOKENIZER_FILES[0], row["text"])
        decoded = (
            load_reference_tokenizer(tokenizer_dir / TOKENIZER_FILES[0])
            .decode(ids, False)
            .encode()
        )
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (packed, decoded)),
        )

    actual = queries.bpe_round_trip(spark, data_dir).collect()
    assert in_order(actual) == in_order(map(compute_digests, table("documents")))
