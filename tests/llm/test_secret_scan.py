"""Secret scanner tests. All credentials in this file are fake and grant no access."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import tracemalloc
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milkshed.llm import layers, queries, secret_scan
from milkshed.llm.__main__ import main
from milkshed.llm.layers import Layer
from milkshed.llm.secret_scan import scan_text
from tests.llm.made_up import documents, in_order, prose

FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 3
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    "ToKen",
    "api_key",
    "ſecret",
    "=",
    " : ",
    '"',
    "ab12",
    "0f" * 9,
    "AKIA",
    "Z" * 7,
    "😀",
]


def encode_base64(data):
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "base64": lambda text: encode_base64(text.encode()),
    "base64 gzip": lambda text: encode_base64(gzip.compress(text.encode(), mtime=0)),
    "base64 zlib": lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    "base64 bzip2": lambda text: base64.encodebytes(bz2.compress(text.encode()))
    .decode()
    .strip(),
    "base64 xz": lambda text: encode_base64(lzma.compress(text.encode(), preset=0)),
}


def find_reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plaintext_secrets_match_reference_rules(text):
    assert [
        secret[:3] for secret in scan_text(text)[0] if not secret[3]
    ] == find_reference_spans(text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4))
def test_decodes_nested_encodings_and_reports_source_span(encodings):
    encoded = FAKE_ACCESS_KEY
    for name in reversed(encodings):
        encoded = ENCODERS[name](encoded)
    secrets, is_complete = scan_text(f"😀 see: {encoded} (bye)")
    assert is_complete
    [decode_path] = [
        secret[3] for secret in secrets if secret[:3] == ("access", 7, 7 + len(encoded))
    ]
    # A compressor may store short input verbatim, so the secret can be found without decompression.
    applied = " ".join(encodings).split()
    assert [x for x in decode_path if x in ENCODERS] == [
        x for x in applied if x in ENCODERS
    ]
    assert set(decode_path) <= set(applied)


@pytest.mark.parametrize(
    "hidden",
    [
        "token%3Dmadeup123",
        "to&#107;en=madeup12&#x33;",
        "to​ken=madeup123",
        "ｔoken=madeup123",
    ],
)
def test_reports_exact_span_of_partially_escaped_secret(hidden):
    text = f"first line\ncaf%C3%A9 \\x41 {hidden} and%20more\nlast line"
    assert [text[start:end] for _, start, end, _ in scan_text(text)[0]] == [hidden]


def test_detects_base64_after_path_prefix_and_repeated_blob():
    blob = encode_base64(f"the key is {FAKE_ACCESS_KEY}".encode())
    assert len(scan_text(f"host/a/{blob} and {blob}")[0]) == 2


@pytest.mark.parametrize("inner", [[], ["url"], ["unicode"], ["base64"]])
def test_detects_key_in_mostly_binary_blob(inner):
    payload = ENCODERS[inner[0]](FAKE_ACCESS_KEY) if inner else FAKE_ACCESS_KEY
    noise = bytes(range(128, 192)) * 9
    blob = encode_base64(noise + payload.encode() + noise)
    assert scan_text(blob) == ([("access", 0, len(blob), ["base64", *inner])], True)


@pytest.mark.parametrize("name", [name for name in ENCODERS if " " in name])
@pytest.mark.parametrize("folder", ["download", "files", "export", "archive"])
def test_detects_compressed_stream_after_path_prefix(name, folder):
    text = f"https://host.example/{folder}/{ENCODERS[name](f'{FAKE_ACCESS_KEY} ' * 20)}".replace(
        "\n", ""
    )
    assert scan_text(text) == (
        [("access", text.index("example"), len(text), name.split())],
        True,
    )


def test_handles_spurious_magic_bytes_and_bad_checksum():
    compressed = gzip.compress(f"{FAKE_ACCESS_KEY} ".encode() * 20, mtime=0)
    assert len(scan_text(encode_base64(b"x^BZh\x1f\x8b" * 50 + compressed))[0]) == 1
    # Deliberately corrupt the checksum by zeroing the gzip trailer.
    assert len(scan_text(encode_base64(compressed[:-8] + bytes(8)))[0]) == 1
    unterminated_headers = encode_base64(b"\x1f\x8b\x08\x08" * 5_000)
    assert scan_text(unterminated_headers, max_decoded_bytes=10_000) == ([], False)


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def reverse_layer(layer, _):
        yield Layer(layer.text[::-1], layer, "mirror", (0, len(layer.text)))

    monkeypatch.setattr(secret_scan, "unwrap", reverse_layer)
    assert scan_text(FAKE_ACCESS_KEY[::-1]) == (
        [("access", 0, len(FAKE_ACCESS_KEY), ["mirror"])],
        True,
    )


def test_flags_decompression_bombs_and_tolerates_corrupt_streams():
    bomb = encode_base64(gzip.compress(gzip.compress(b" " * 5_000_000)))
    assert scan_text(f"{FAKE_ACCESS_KEY} {bomb}", max_decoded_bytes=10_000) == (
        [("access", 0, len(FAKE_ACCESS_KEY), [])],
        False,
    )
    compressed = gzip.compress(f"{FAKE_ACCESS_KEY} {prose(1, 500)}".encode())
    assert len(scan_text(encode_base64(compressed[:400]))[0]) == 1
    assert scan_text(encode_base64(compressed[:3] + bytes(range(200, 255)))) == (
        [],
        True,
    )


def test_scans_large_layer_completely_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(layers, "CHUNK_BYTES", 1 << 18)
    bomb = encode_base64(gzip.compress(b" " * 12_000_000 + FAKE_ACCESS_KEY.encode()))
    adjacent_blob = ENCODERS["base64"](ENCODERS["url"](FAKE_ACCESS_KEY))
    tracemalloc.start()
    secrets, is_complete = scan_text(f"{bomb} {adjacent_blob}")
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [secret[3] for secret in secrets] == [["base64", "gzip"], ["base64", "url"]]
    assert is_complete and peak_bytes < 4_000_000
    assert scan_text(f"{bomb} {adjacent_blob}", max_decoded_bytes=10_000) == (
        secrets[1:],
        False,
    )


@pytest.mark.parametrize("inner", ENCODERS)
@pytest.mark.parametrize("outer", ["base64", "base64 xz"])
def test_decodes_payload_spanning_chunk_boundaries(monkeypatch, outer, inner):
    monkeypatch.setattr(layers, "CHUNK_BYTES", 300)
    monkeypatch.setattr(layers, "OVERLAP_BYTES", 200)
    for length in range(0, 300, 37):
        innermost = ENCODERS["base64 zlib"](
            f"{prose(length, 400)} {f'{FAKE_ACCESS_KEY} ' * 20}"
        )
        text = ENCODERS[outer](
            f"{'é' * length} {ENCODERS[inner](f'{innermost} ')} {prose(1, 99)}"
        )
        assert [secret[:3] for secret in scan_text(text)[0]] == [
            ("access", 0, len(text))
        ]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "%zz %ff \\ud800 &#9999999;"),
        (4, f"{long_text} {FAKE_ACCESS_KEY}"),
    ]
    result_df = secret_scan.find_secrets(
        documents(spark, rows + [(None, ENCODERS["url"](FAKE_ACCESS_KEY))] * 2)
    )
    assert in_order(
        result_df.select("doc_id", "secrets.start", "is_complete").collect()
    ) == in_order(
        [(1, [], True), (2, [], True), (3, [], True), (4, [len(long_text) + 1], True)]
        + [(None, [0], True)] * 2
    )
    assert secret_scan.find_secrets(documents(spark, [])).collect() == []


def test_matches_reference_on_shared_documents(spark, data_dir, table):
    texts = {row["doc_id"]: row["text"] for row in table("documents")}
    results = queries.secret_spans(spark, data_dir).collect()
    assert len(results) == len(texts) and any(row.spans for row in results)
    for row in results:
        plaintext_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(plaintext_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(plaintext_spans)
        assert set(plaintext_spans) <= set(row.spans.split(","))


def test_cli_writes_result_to_parquet(spark, data_dir, table, tmp_path):
    main(["secret_spans", data_dir, str(tmp_path / "found")])
    assert spark.read.parquet(str(tmp_path / "found")).count() == len(
        table("documents")
    )
