import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from milkshed.llm import warc
from tests.llm.made_up import in_order, prose, with_conflicting_columns

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
LARGE, SMALL = "é" * 500, "é" * 499 + "e"
# Synthetic pages, including a body that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    (1, "http://example.com/a", LARGE),
    (1, "http://example.com/a", LARGE),
    (9, None, LARGE),
    (None, "http://example.com/none", LARGE),
    (2, "http://example.com/\r\nWARC-Type: forged", SMALL),
    (3, "", SMALL),
    (4, "http://example.com/null", None),
    (5, "http://example.com/empty", ""),
    (6, "http://example.com/fake", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (7, "http://example.com/long", prose(1, 400_000)),
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "a crawl"
    return archive_dir, warc.write_archives(
        pages(spark, PAGES).coalesce(2), str(archive_dir), CAPTURED_AT
    )


def test_round_trips_edge_case_pages(archive):
    def build_expected_record(page_id, _, html):
        payload = (html or "").encode()
        stored_fields = (
            ("revisit", 9, None) if page_id == 1 else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *stored_fields

    records_df = warc.read_records(archive[1], str(archive[0])).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert in_order(records_df.collect()) == in_order(
        build_expected_record(*page) for page in PAGES
    )


def test_index_points_to_valid_warc_records(archive):
    archive_dir, index_df = archive
    headers_by_page = {}
    for entry in index_df.collect():
        gzip_member = (archive_dir / "records" / entry.file).read_bytes()[
            entry.offset :
        ][: entry.length]
        header, _, block = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers_by_page[entry.page_id] = fields = dict(
            line.split(": ", 1) for line in lines
        )
        assert version == "WARC/1.1" and fields["WARC-Type"] == entry.record_type
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert headers_by_page[1]["WARC-Refers-To"] == headers_by_page[9]["WARC-Record-ID"]
    assert headers_by_page[1]["WARC-Date"] == "2024-05-06T07:08:09Z"


def test_reads_only_selected_records(archive):
    archive_dir, index_df = archive
    records_df = warc.read_records(
        index_df.filter("url LIKE '%/empty' OR page_id = 3"), str(archive_dir)
    )
    assert sorted(row.page_id for row in records_df.collect()) == [3, 5]


def test_revisit_records_match_reference_on_remote_filesystem(
    spark, tmp_path, remote_path
):
    rows = [(i * 37 % 101, None, prose(i % 20, 15 * (i % 20))) for i in range(100)]
    index_df = warc.write_archives(
        pages(spark, rows).coalesce(2), remote_path, CAPTURED_AT
    )
    records_df = warc.read_records(index_df, remote_path).select(
        "page_id", "refers_to", "payload"
    )
    max_id_by_html = {
        html: page_id for page_id, _, html in sorted(rows) if len(html) >= 1000
    }
    assert in_order(records_df.collect()) == in_order(
        (
            (key, max_id_by_html[html], None)
            if key < max_id_by_html.get(html, key)
            else (key, None, html.encode())
        )
        for key, _, html in rows
    )
    archives = (
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("records/*/part-*")
    )
    assert sum(archive.count(b"WARC/1.1\r\n") for archive in archives) == 100


def test_coalesces_nearby_ranges_up_to_max_read_size():
    spans = [(0, 10), (10, 10), (25, 10), (100, 10), (110, 500), (610, 10)]
    reads = list(warc.coalesce_ranges(spans, max_gap=5, max_read=100))
    assert reads == [spans[:3], [spans[3]], [spans[4]], [spans[5]]]


def test_empty_input_writes_empty_archive(spark, tmp_path, remote_path):
    for archive_dir in (f"{tmp_path}/near", f"{remote_path}/far"):
        index_df = warc.write_archives(pages(spark, []), archive_dir, CAPTURED_AT)
        assert warc.read_records(index_df, archive_dir).collect() == []
