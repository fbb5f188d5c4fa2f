"""Byte-exact round-trip tests for the WARC archive. All records, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import re
import shutil
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring

from tests.llm.corpora import table, to_sorted_tuples, with_conflicting_columns
from tickloom.llm.warc import PayloadArchive, page_captures
from tickloom.llm.warc_files import get_header_field, read_warc, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, 12, tzinfo=UTC)


def make_warc_record(fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-LENGTH:  %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def read_gzip_members(directory):
    for path in directory.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            if member := decompressor.decompress(remaining):
                yield member
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_records_round_trip_byte_for_byte(spark, tmp_path):
    content_type = b"Content-Type: application/http; msgtype=response\r\n"
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    records = [
        make_warc_record(
            b"WARC-Type: warcinfo\r\nX-Folded: a\r\n \tb\xff\r\n", b"software: none"
        ),
        make_warc_record(b"WARC-Type: resource\r\n", body),
        make_warc_record(b"WARC-Type: resource\r\n", b"\0" * (17 << 20)),
        make_warc_record(content_type, b"HTTP/1.1 304 cut off"),
        *[
            make_warc_record(
                content_type,
                b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n%s" % (i % 9, body),
            )
            for i in range(20)
        ],
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in/packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    (tmp_path / "in/empty.warc").touch()
    archive = PayloadArchive(spark, tmp_path / "store", shard_records=3)
    archive.store_records(read_warc(spark, tmp_path / "in"))
    assert sorted(
        row[0] for row in archive.payloads().select("n_records").collect()
    ) == [1, 1, 1, 21]
    write_warc(archive.records(), tmp_path / "out")
    assert sorted(read_gzip_members(tmp_path / "out")) == sorted(records)


def test_large_duplicate_payloads_become_revisit_records(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    pages = [
        ((5, "http://a.test/ x\r\nWARC-Type: revisit", large), "response", None),
        ((5, "http://a.test/ x\r\nWARC-Type: revisit", large), "response", None),
        ((-1, None, large), "revisit", 5),
        ((None, "", large), "revisit", 5),
        ((6, "http://b.test/é", small), "response", None),
        ((7, "http://b.test/é", small), "response", None),
        ((8, None, None), "response", None),
        ((9, None, ""), "response", None),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [page for page, *_ in pages])
    )
    write_warc(
        PayloadArchive(spark, tmp_path / "store")
        .store_pages(pages_df, CAPTURED_AT)
        .records(),
        tmp_path / "out",
    )
    records = read_warc(spark, tmp_path / "out")
    expected = [
        (
            page[0],
            len(payload := (page[2] or "").encode()),
            hashlib.sha1(payload).hexdigest(),
            *outcome,
        )
        for page, *outcome in pages
    ]
    assert to_sorted_tuples(page_captures(records).collect()) == to_sorted_tuples(
        expected
    )
    assert {
        row[0] for row in records.select(get_header_field("warc-target-uri")).collect()
    } == {
        "about:blank",
        "http://a.test/%20x%0D%0AWARC-Type:%20revisit",
        "http://b.test/é",
    }


def test_detects_corrupt_payload(spark, tmp_path):
    PayloadArchive(spark, tmp_path / "store").store_pages(
        table(spark, PAGES_SCHEMA, [(1, None, "original")]), CAPTURED_AT
    )
    shutil.copytree(tmp_path / "store/headers", tmp_path / "damaged/headers")
    payloads = pq.read_table(tmp_path / "store/payloads").drop_columns("payload")
    pq.write_table(
        payloads.append_column("payload", pa.array([b"changed"])),
        tmp_path / "damaged/payloads",
    )
    with pytest.raises(Exception, match="damaged payload"):
        PayloadArchive(spark, tmp_path / "damaged").records().collect()


def test_relocated_archive_is_read_without_shuffling_payloads(spark, tmp_path, capsys):
    pages = [(page_id, None, f"page {page_id}") for page_id in range(40)]
    PayloadArchive(spark, tmp_path / "store").store_pages(
        table(spark, PAGES_SCHEMA, pages), CAPTURED_AT
    )
    shutil.copytree(tmp_path / "store", tmp_path / "it's moved")
    records = PayloadArchive(spark, tmp_path / "it's moved").records()
    records.explain()
    assert re.search(
        r"Sort \[digest.*\n(.*(Filter|Project).*\n)*.*Bucketed: true",
        capsys.readouterr().out,
    )
    assert (
        sorted((row.ordinal, None, row.payload.decode()) for row in records.collect())
        == pages
    )


def test_rejects_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tickloom.llm.warc._digest", lambda payload: substring(payload, 1, 1)
    )
    with pytest.raises(Exception, match="same SHA-256"):
        PayloadArchive(spark, tmp_path).store_pages(
            table(spark, PAGES_SCHEMA, [(1, None, "ab"), (2, None, "ac")]), CAPTURED_AT
        )


def test_existing_archive_is_not_overwritten(spark, tmp_path):
    archive = PayloadArchive(spark, tmp_path).store_pages(
        table(spark, PAGES_SCHEMA, [(1, None, "first")]), CAPTURED_AT
    )
    with pytest.raises(FileExistsError):
        archive.store_pages(
            table(spark, PAGES_SCHEMA, [(2, None, "second")]), CAPTURED_AT
        )
    assert [row.payload for row in archive.records().collect()] == [b"first"]


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_warc_record(b"", b"some bytes")[:-7])
    with pytest.raises(Exception, match="cut.warc is not a whole WARC file"):
        read_warc(spark, tmp_path).collect()


def test_empty_table(spark, tmp_path):
    archive = PayloadArchive(spark, tmp_path / "store").store_pages(
        table(spark, PAGES_SCHEMA, []), CAPTURED_AT
    )
    write_warc(archive.records(), tmp_path / "out")
    assert page_captures(read_warc(spark, tmp_path / "out")).collect() == []
