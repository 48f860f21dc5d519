"""Tests for writing WARC files and reading them in chunks. All pages and URLs are synthetic test data."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import tracemalloc
from collections import Counter

import pytest

from nightaudit.llm import queries, warc
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_texts,
    read_rows,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2024-06-07T00:00:00Z"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_expected_records(pages, revisit_from_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    sorted_payloads = sorted(payloads, key=lambda page: (page[0] is not None, page[0]))
    max_id_by_payload = {payload: page_id for page_id, payload in sorted_payloads}
    expected = Counter()
    for page_id, payload in payloads:
        is_revisit = (
            len(payload) >= revisit_from_bytes and max_id_by_payload[payload] != page_id
        )
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        expected[page_id, len(payload), digest(payload), *type_and_reference] += 1
    return expected


def make_warc_record(block, *headers):
    header_lines = [
        "WARC/1.0",
        "WARC-Record-ID: <urn:test>",
        *headers,
        f"content-length:{len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def test_round_trip_query_returns_every_page(spark, medium_dir):
    records = queries.warc_round_trip(spark, medium_dir).drop("record_id")
    assert to_multiset(records) == build_expected_records(
        read_rows(medium_dir, "pages")
    )


@pytest.mark.parametrize("revisit_from_bytes", [0, 2])
def test_edge_case_pages_round_trip_in_chunks(
    spark, tmp_path, monkeypatch, revisit_from_bytes
):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 600)
    html_bodies = [
        *make_edge_case_texts(),
        "x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        "é" * 1000,
        "y" * 2000,
    ]
    urls = [None, "", "http://example.com/a b\r\nPage-ID: 5", "http://example.com/é"]
    pages = [
        (page_id, urls[page_id % 4], html) for page_id, html in enumerate(html_bodies)
    ]
    pages += [pages[5], pages[14], (None, None, "x"), (None, None, "alone")]
    pages_df = with_clashing_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(2)
    )

    splits = warc.write_warc(
        pages_df, str(tmp_path / "a b+c%20"), DATE, revisit_from_bytes, chunk_bytes=777
    )
    chunks = warc.read_chunks(splits, chunk_bytes=1000)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page",
    ]
    records = warc.resolve_records(chunks).select(columns)
    assert splits.count() > 2 and to_multiset(records) == build_expected_records(
        pages, revisit_from_bytes
    )
    for chunk in chunks.where(
        "record_type = 'response' AND page_id IS NOT NULL"
    ).collect():
        payload_prefix = (html_bodies[chunk.page_id] or "").encode()[
            : 1000 * (chunk.chunk_number + 1)
        ]
        assert (chunk.data, chunk.digest_so_far) == (
            payload_prefix[1000 * chunk.chunk_number :],
            digest(payload_prefix),
        )
    chunks_from_listing = warc.read_chunks(
        warc.list_archives(spark, str(tmp_path / "a b+c%20")), chunk_bytes=1000
    )
    assert to_multiset(chunks_from_listing.drop("data")) == to_multiset(
        chunks.drop("data")
    )


def test_writes_standard_warc_and_omits_revisit_payloads(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://example.com/", "<p>hi"), (2, None, "<p>hi")], PAGES_SCHEMA
    ).coalesce(1)
    warc.write_warc(pages_df, str(tmp_path), DATE)
    [archive] = tmp_path.iterdir()
    _, revisit, response = (
        gzip.decompress(archive.read_bytes()).decode().split("WARC/1.1\r\n")
    )
    header_blocks = [record.split("\r\n\r\n")[0] for record in (revisit, response)]
    headers = [
        dict(line.split(": ") for line in header_block.split("\r\n"))
        for header_block in header_blocks
    ]
    assert (
        headers[0]["WARC-Refers-To"]
        == headers[1]["WARC-Record-ID"]
        != headers[0]["WARC-Record-ID"]
    )
    assert (
        headers[0]["WARC-Payload-Digest"]
        == headers[1]["WARC-Payload-Digest"]
        == f"sha1:{digest(b'<p>hi')}"
    )
    assert "<p>hi" not in revisit and response.endswith("\r\n\r\n<p>hi\r\n\r\n")
    for record, record_headers in zip((revisit, response), headers):
        assert (
            int(record_headers["Content-Length"])
            == len(record.split("\r\n\r\n", 1)[1]) - 4
        )


def test_reads_uncompressed_archives_with_other_record_types(spark, tmp_path):
    content = make_warc_record(b"a: b\r\n", "warc-type: warcinfo") + make_warc_record(
        b"", "WARC-Type: revisit"
    )
    (tmp_path / "other.warc").write_bytes(content)
    records = warc.resolve_records(
        warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    )
    assert to_multiset(records.select("record_type", "payload_bytes")) == Counter(
        [("warcinfo", 6), ("revisit", None)]
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        # These test archives are intentionally corrupted.
        (make_warc_record(b"0123456789")[:-9], "cut off"),
        (make_warc_record(b"0123456789")[:20], "cut off"),
        (
            make_warc_record(
                b"a", "WARC-Type: response", f"WARC-Payload-Digest: sha1:{digest(b'b')}"
            ),
            "declared digest",
        ),
        (b"<html>\n", "where a record should begin"),
    ],
)
def test_corrupt_archive_raises_value_error(tmp_path, content, complaint):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(ValueError, match=complaint):
        list(warc.read_split(f"file:{tmp_path}/bad.warc", 0, len(content), 4))


def test_reads_large_record_with_bounded_memory(tmp_path):
    content = gzip.compress(
        make_warc_record(random.Random(0).randbytes(1000) * 80_000), 1
    )
    (tmp_path / "huge.warc.gz").write_bytes(content)
    tracemalloc.start()
    chunks = warc.read_split(
        f"file:{tmp_path}/huge.warc.gz", 0, len(content), warc.CHUNK_BYTES
    )
    total_bytes = sum(len(chunk["data"]) for chunk in chunks)
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total_bytes == 80_000_000 and peak_memory < 10_000_000
