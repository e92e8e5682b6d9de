"""Tests for writing and reading WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib
import zlib

import pytest

from morrowatt.llm.warc import (
    read_records,
    resolve_revisits,
    restore_pages,
    write_archives,
)
from tests.builders import at, create_df, rows
from tests.llm.samples import generate_text, with_conflicting_columns

SUMMARY_COLUMNS = ("page_id", "record_type", "refers_to", "payload_bytes")
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é" * 4


def pages(spark, records):
    return with_conflicting_columns(
        create_df(spark, records, "page_id long, url string, html string")
    ).repartition(3)


def round_trip_warc(spark, tmp_path, records, **options):
    write_archives(pages(spark, records), str(tmp_path / "out"), **options)
    return read_records(spark, str(tmp_path / "out"))


def iter_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(remaining)
        assert decompressor.eof
        remaining = decompressor.unused_data


def test_pages_round_trip_through_deduplicated_archives(spark, tmp_path):
    payloads = [generate_text(1, 50), generate_text(1, 50), WARC_LIKE_PAYLOAD, ""]
    records = [
        (
            n,
            f"https://example.org/{n}?a=%20",
            payloads[n % 4] if n % 5 else generate_text(n, 30),
        )
        for n in range(200)
    ]
    warc_df = round_trip_warc(spark, tmp_path, records, file_bytes=5000)
    assert len(list((tmp_path / "out").glob("*.warc.gz"))) >= 7
    assert rows(restore_pages(warc_df)) == records
    first_id_by_html, expected = {}, []
    for page_id, _, html in records:
        original_id = first_id_by_html.setdefault(html, page_id) if html else page_id
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                *type_and_ref,
                len(html.encode()),
                hashlib.sha256(html.encode()).hexdigest(),
            )
        )
    assert (
        rows(resolve_revisits(warc_df), *SUMMARY_COLUMNS, "payload_digest") == expected
    )


def test_deduplicates_only_payloads_of_at_least_100_bytes(spark, tmp_path):
    records = [
        (4, "u", "x" * 99),
        (3, "u", "x" * 99),
        (2, "u", "é" * 50),
        (-1, "u", "é" * 50),
    ]
    assert rows(
        resolve_revisits(round_trip_warc(spark, tmp_path, records)), *SUMMARY_COLUMNS
    ) == [
        (-1, "response", None, 100),
        (2, "revisit", -1, 100),
        (3, "response", None, 99),
        (4, "response", None, 99),
    ]


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    html = generate_text(1, 50)
    round_trip_warc(
        spark,
        tmp_path,
        [(1, "http://a.example/", html), (2, None, html)],
        captured_at=at("2025-01-02 03:04"),
    )
    fields_by_type = {}
    for record in (
        member
        for path in (tmp_path / "out").glob("*.warc.gz")
        for member in iter_gzip_members(path)
    ):
        header, _, body = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-01-02T03:04:00Z")
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert (
            fields["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(body[:-4]).hexdigest()}"
        )
        assert (html.encode() in body) == (fields["WARC-Type"] == "response")
        fields_by_type[fields["WARC-Type"]] = fields
    assert (
        fields_by_type["revisit"]["WARC-Refers-To"]
        == fields_by_type["response"]["WARC-Record-ID"]
    )
    assert fields_by_type["revisit"]["WARC-Refers-To-Target-URI"] == "http://a.example/"
    assert (
        fields_by_type["revisit"]["WARC-Payload-Digest"]
        == fields_by_type["response"]["WARC-Payload-Digest"]
    )


def test_handles_nulls_duplicate_rows_and_large_payloads(spark, tmp_path):
    html = generate_text(1, 50)
    records = [
        (1, None, None),
        (2, "a\r\nb: c", html),
        (2, "a\r\nb: c", html),
        (2, "z", html),
        (None, "u", html),
    ]
    resolved_df = resolve_revisits(
        round_trip_warc(spark, tmp_path, [*records, (3, "", "x" * 17_000_000)])
    )
    assert rows(resolved_df, "page_id", "url", "record_type", "payload_bytes") == [
        (1, "urn:page:1", "response", 0),
        (2, "a%0D%0Ab:%20c", "response", len(html.encode())),
        (2, "z", "revisit", len(html.encode())),
        (3, "urn:page:3", "response", 17_000_000),
    ]


def test_empty_input_writes_no_records_and_existing_output_raises(spark, tmp_path):
    assert rows(resolve_revisits(round_trip_warc(spark, tmp_path, []))) == []
    with pytest.raises(Exception, match="already exists"):
        round_trip_warc(spark, tmp_path, [])


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    content = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <gone>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(content)
    actual = rows(
        resolve_revisits(read_records(spark, str(tmp_path))), *SUMMARY_COLUMNS
    )
    assert actual == [(None, "response", None, 5), (None, "revisit", None, None)]
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(content[:-7]))
    with pytest.raises(Exception, match="ends inside a record"):
        read_records(spark, str(tmp_path)).collect()
