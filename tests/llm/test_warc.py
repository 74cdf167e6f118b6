import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from millrace.llm import queries, warc
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, read_dataset_rows, make_df


def make_captures_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, payload binary")
    )


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(spark, rows, archive_dir, **options):
    warc.write_archives(make_captures_df(spark, rows), str(archive_dir), **options)
    return warc.resolve_revisits(warc.read_archives(spark, str(archive_dir)))


def read_gzip_members(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_round_trip_stores_duplicate_pages_as_revisits(spark, data_dir, tmp_path):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_dataset_rows(data_dir, "pages")
    ]
    pages += [
        (-1, None, pages[0][2]),
        (10**6, None, pages[1][2]),
        (-2, None, None),
        (-3, None, ""),
    ]
    make_df(spark, pages, "page_id bigint, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    payloads = sorted((page_id, (html or "").encode()) for page_id, _, html in pages)
    canonical_page_ids = {payload: page_id for page_id, payload in payloads}
    expected = [
        (page_id, len(payload), sha1(payload))
        + (
            ("response", None)
            if canonical_page_ids[payload] == page_id
            else ("revisit", canonical_page_ids[payload])
        )
        for page_id, payload in payloads
    ]
    assert_rows_equal(queries.page_archive_records(spark, str(tmp_path)), expected)


def test_round_trip_handles_edge_case_rows_and_skewed_payloads(any_scale, tmp_path):
    # Synthetic values crafted to mimic a WARC record boundary and header.
    boundary_payload = b"\xff\x00\r\n\r\nWARC/1.1\r\n"
    injection_url = "http://a.example/é x\r\nWARC-Type: revisit"
    rows = [
        (page_id, f"http://a.example/{page_id}", boundary_payload)
        for page_id in range(40)
    ]
    rows += [
        (50, None, None),
        (51, "", b""),
        (52, injection_url, b"x"),
        (52, injection_url, b"x"),
        (None, None, b"x"),
    ]
    expected = [(page_id, "revisit", 39, boundary_payload) for page_id in range(39)]
    expected += [
        (39, "response", None, boundary_payload),
        (50, "revisit", 51, b""),
        (51, "response", None, b""),
    ]
    expected += [
        (52, "response", None, b"x"),
        (52, "response", None, b"x"),
        (None, "revisit", 52, b"x"),
    ]
    records = round_trip(any_scale, rows, tmp_path / "out", records_per_file=7)
    assert_rows_equal(
        records.select("page_id", "record_type", "refers_to", "payload"), expected
    )


def test_min_revisit_bytes_exempts_small_payloads_and_large_payloads_are_not_truncated(
    spark, tmp_path
):
    large_payload = b"long " * 4_000_000
    rows = [
        (1, "u", b"ab"),
        (2, "u", b"ab"),
        (3, "u", large_payload),
        (4, "u", large_payload),
    ]
    records = round_trip(spark, rows, tmp_path / "out", min_revisit_bytes=3)
    expected = [
        (1, None, 2),
        (2, None, 2),
        (3, 4, len(large_payload)),
        (4, None, len(large_payload)),
    ]
    assert_rows_equal(
        records.selectExpr("page_id", "refers_to", "length(payload)"), expected
    )


def test_writes_one_valid_warc_record_per_gzip_member(spark, tmp_path):
    rows = [
        (1, "http://a.example/1", b"<p>body</p>"),
        (2, "http://a.example/2", b"<p>body</p>"),
    ]
    warc.write_archives(
        make_captures_df(spark, rows),
        str(tmp_path / "out"),
        captured_at=datetime(2025, 3, 1, tzinfo=UTC),
    )
    records = {}
    for member in read_gzip_members(tmp_path / "out"):
        header, block = re.fullmatch(
            rb"WARC/1.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", member, re.DOTALL
        ).groups()
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n"))
        assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
            len(block),
            f"sha1:{sha1(block)}",
        )
        assert fields["WARC-Payload-Digest"] == f"sha1:{sha1(b'<p>body</p>')}"
        assert (b"body" in block) == (fields["WARC-Type"] == "response")
        records[fields["WARC-Type"]] = fields
    response = records["response"]
    revisit = records["revisit"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a.example/2"
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2025-03-01T00:00:00Z"
    )


def test_empty_input_returns_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    assert_rows_equal(round_trip(spark, [], tmp_path / "out"), [])
    with pytest.raises(AnalysisException):
        round_trip(spark, [], tmp_path / "out")


def test_orphan_revisit_has_null_payload_and_truncated_file_raises(spark, tmp_path):
    # Synthetic records; the second is deliberately truncated.
    orphan_revisit = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:x>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(orphan_revisit)
    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert_rows_equal(
        records.select("record_type", "payload", "refers_to"), [("revisit", None, None)]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    )
    with pytest.raises(PythonException, match="ends inside a record"):
        warc.read_archives(spark, str(tmp_path)).collect()
