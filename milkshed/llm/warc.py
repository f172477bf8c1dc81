"""Write web pages as indexed WARC archives, and read selected records back by byte range.

Each record is a separate gzip member, so it can be read independently. The index stores each
record's file, offset, length, URL and digest. To read, filter the index like any other table; the
selected ranges are sorted and coalesced so that nearby records are fetched in one request.

Executors open the archives with PyArrow, falling back to Spark's writer and reader on file systems
that PyArrow does not support. Each archive is then a single file in a partition directory named
after it, and is read in full.
"""

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sha2, struct, unhex
from pyspark.sql.types import StructType

from milkshed.skew import lookup_join, repartition_for_compute
from milkshed.sources.folders import Folder
from milkshed.sources.scratch import materialize, scratch_scope
from milkshed.workers import map_batches

MIN_REVISIT_BYTES = 1000
# Ranges at most this far apart are coalesced into one read of up to MAX_READ_BYTES.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20
COMPRESSION_LEVEL = 4
# The WARC 1.1 profile URI for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"

INDEX_SCHEMA = """page_id bigint, url string, record_type string, payload_digest string,
    file string, offset bigint, length bigint"""
RECORD_SCHEMA = """page_id bigint, url string, record_type string, payload_digest string,
    payload_bytes bigint, refers_to bigint, payload binary"""


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Archive rows of ``page_id``, ``url`` and ``html`` in a new folder and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response and the rest as revisit records. A null ``html`` becomes an empty
    payload, and a page without a URL is archived under a URN. Duplicate rows produce duplicate
    records, a page without an id is always a response, and empty input gives an empty index. Pages
    may be any length, and extra columns are ignored.

    Archives are content-addressed and published atomically, and the index alone determines which
    archives are valid, so retried or lost tasks are safe.
    """
    folder = Folder(pages.sparkSession, path)
    records = folder / "records"
    date = f"{captured_at.astimezone(UTC):%FT%TZ}"
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    write_fn = _write_directly if records.is_known_to_arrow else _write_with_spark
    with scratch_scope():
        revisits = _find_revisits(
            payloads.filter(F.length("payload") >= min_revisit_bytes)
        )
        with_originals = payloads.join(
            revisits.hint("shuffle_hash"), ["page_id", "content"], "left"
        )
        write_fn(with_originals.drop("content"), records, date).write.parquet(
            (folder / "index").path
        )
    return read_index(pages.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet((Folder(spark, path) / "index").path)


def read_records(index_rows: DataFrame, path: str) -> DataFrame:
    """Read the records referenced by ``index_rows``, as stored in the archives.

    A revisit record has no ``payload``, but reports the size and digest of the original.
    A response whose payload does not match its digest fails the job.
    """
    records = Folder(index_rows.sparkSession, path) / "records"
    records_uri = records.uri
    locations = index_rows.select("file", "offset", "length")
    if not records.is_known_to_arrow:
        return _read_with_spark(locations, records)
    locations = repartition_for_compute(
        locations, ["file", f"offset div {MAX_READ_BYTES}"]
    )

    def read_batch(batch, arrow_schema):
        file_system, root = FileSystem.from_uri(records_uri)
        for name, rows in groupby(batch.to_pylist(), itemgetter("file")):
            with file_system.open_input_file(f"{root}/{name}") as archive:
                for spans in coalesce_ranges(map(itemgetter("offset", "length"), rows)):
                    start = spans[0][0]
                    data = archive.read_at(sum(spans[-1]) - start, start)
                    members = (
                        data[offset - start : offset - start + size]
                        for offset, size in spans
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, members)), arrow_schema
                    )

    sorted_locations = locations.sortWithinPartitions("file", "offset")
    return map_batches(sorted_locations, read_batch, StructType.fromDDL(RECORD_SCHEMA))


def coalesce_ranges(
    spans: Iterable[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` spans so that each group can be fetched in one read."""
    group: list[tuple[int, int]] = []
    for offset, length in spans:
        is_near = group and offset - sum(group[-1]) <= max_gap
        if group and not (is_near and offset + length - group[0][0] <= max_read):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return pages that duplicate a page with a larger id, with the largest as their ``original``."""
    digests = materialize(
        payloads.filter("page_id IS NOT NULL").select("page_id", "url", "content")
    )
    groups = digests.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("original"),
        F.min("page_id").alias("lowest"),
    )
    duplicates = lookup_join(
        digests.drop("url"), groups.filter("lowest < original.page_id"), ["content"]
    )
    return duplicates.filter("page_id < original.page_id").drop("lowest").distinct()


def _write_directly(pages: DataFrame, records: Folder, date: str) -> DataFrame:
    records_uri = records.uri

    def write_archive(batch, arrow_schema):
        file_system, root = FileSystem.from_uri(records_uri)
        file_system.create_dir(root)
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as archive:
            entries = _write_members(archive, batch, date)
        file_system.move(temp_path, f"{root}/{entries[0]['file']}")
        yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    return map_batches(pages, write_archive, StructType.fromDDL(INDEX_SCHEMA))


def _write_with_spark(pages: DataFrame, records: Folder, date: str) -> DataFrame:
    """Write each archive as one text line, using an empty gzip member as the line separator."""

    def pack_archive(batch, arrow_schema):
        entries = _write_members(archive := io.BytesIO(), batch, date)
        entries[0]["archive"] = archive.getvalue()
        yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    schema = StructType.fromDDL(f"{INDEX_SCHEMA}, archive binary")
    packed = materialize(map_batches(pages, pack_archive, schema))
    lines = packed.filter("archive IS NOT NULL").selectExpr("file", "string(archive)")
    write_options = {
        "lineSep": gzip.compress(b"", mtime=0).decode("latin-1"),
        "encoding": "ISO-8859-1",
    }
    lines.dropDuplicates(["file"]).write.partitionBy("file").options(
        **write_options
    ).text(records.path)
    return packed.drop("archive")


def _read_with_spark(locations: DataFrame, records: Folder) -> DataFrame:
    reader = locations.sparkSession.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    archives = reader.load(records.path)
    archives = archives.selectExpr(
        "regexp_extract(path, '.*/file=([^/]+)/') AS file", "content"
    )
    spans = locations.groupBy("file").agg(
        collect_list(struct("offset", "length")).alias("spans")
    )
    members_expr = "explode(transform(spans, span -> substr(content, span.offset + 1, span.length)))"

    def parse_batch(batch, arrow_schema):
        yield pa.RecordBatch.from_pylist(
            list(map(_parse_record, batch[0].to_pylist())), arrow_schema
        )

    members = archives.join(spans.hint("shuffle_hash"), "file").selectExpr(members_expr)
    return map_batches(members, parse_batch, StructType.fromDDL(RECORD_SCHEMA))


def _write_members(archive: BinaryIO, pages: pa.RecordBatch, date: str) -> list[dict]:
    content_hash, entries = hashlib.sha256(), []
    for row in pages.to_struct_array():
        page = row.as_py()
        entry = {
            "page_id": page["page_id"],
            "url": page["url"],
            "record_type": "revisit" if page["original"] else "response",
            "payload_digest": hashlib.sha1(page["payload"]).hexdigest(),
        }
        member = gzip.compress(
            _build_record(page | entry, date), COMPRESSION_LEVEL, mtime=0
        )
        entries.append(entry | {"offset": archive.tell(), "length": len(member)})
        archive.write(member)
        content_hash.update(member)
    return [
        entry | {"file": f"{content_hash.hexdigest()[:32]}.warc.gz"}
        for entry in entries
    ]


def _build_record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = page["payload_digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<{_build_record_urn(page, digest)}>",
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(page, digest),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_build_record_urn(original, digest)}>",
            "WARC-Refers-To-Target-URI": _build_target_uri(original, digest),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _build_record_urn(page: dict, digest: str) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['page_id']} {digest} {page['url']}"
    ).urn


def _build_target_uri(page: dict, digest: str) -> str:
    """Return the URL, percent-encoded to prevent header injection, or a URN if there is no URL."""
    return (
        quote(page["url"], URI_PUNCTUATION)
        if page["url"]
        else _build_record_urn(page, digest)
    )


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _parse_record(member: bytes) -> dict:
    fields, rest = _split_headers(gzip.decompress(member))
    http_headers, payload = _split_headers(rest[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    id_fields = {"page_id": "Page-ID", "refers_to": "Refers-To-Page-ID"}
    return {
        column: int(fields[name])
        for column, name in id_fields.items()
        if name in fields
    } | {
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload": payload if is_response else None,
    }
