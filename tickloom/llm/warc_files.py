"""Read and write WARC files (ISO 28500) with Spark's built-in data sources, on any file system that Spark supports.

A record consists of a ``head`` and a ``payload``. The head is the WARC header plus, if the record holds an HTTP
message, the HTTP header, byte for byte. Concatenating the head, the payload and two CRLFs gives the original record.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)

from tickloom.llm.frames import eager_shuffle_cleanup
from tickloom.session import register_module_by_value
from tickloom.sources.folders import Folder, OwnedFolder

register_module_by_value(__name__)

RECORD_END = b"\r\n\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "ordinal": pa.int64(),
        "head": pa.binary(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 8 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def get_header_field(name: str) -> Column:
    """Extract a field from the row's WARC header, or null if it is missing or empty. Names are case-insensitive."""
    header = substring_index(col("head").cast("string"), RECORD_END.decode(), 1)
    return nullif(
        regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while version := stream.readline():
        lines = [version]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not version.startswith(b"WARC/") or not (
            length_match := _CONTENT_LENGTH_PATTERN.search(header)
        ):
            raise ValueError("a record lacks its version or its length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a record does not end where its length says")
        payload_start = 0
        if _HTTP_CONTENT_TYPE_PATTERN.search(header):
            payload_start = (
                blank_line.end()
                if (blank_line := _BLANK_LINE_PATTERN.search(block))
                else len(block)
            )
        yield header + block[:payload_start], block[payload_start:]


def _parse_file(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    rows, n_bytes = [], 0
    try:
        for ordinal, (head, payload) in enumerate(_split_records(stream)):
            rows.append(
                {"file": path, "ordinal": ordinal, "head": head, "payload": payload}
            )
            if (n_bytes := n_bytes + len(head) + len(payload)) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, n_bytes = [], 0
    except (EOFError, OSError, ValueError) as error:
        raise ValueError(f"{path} is not a whole WARC file: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield from _parse_file(path.as_py(), content.as_py())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into ``file``, ``ordinal``, ``head`` and ``payload`` rows.

    A task loads the raw file into memory, which Spark limits to 2 GB, and decompresses it a few megabytes at a time.
    An empty file yields no records. A corrupt file fails the job with its path, so no record is silently dropped.
    """
    files = spark.read.format("binaryFile").load(str(path)).select("path", "content")
    return files.mapInArrow(
        _parse_files, "file string, ordinal long, head binary, payload binary"
    )


def _to_gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member minus its last byte, which the text writer restores as a NUL separator.

    That byte is the most significant byte of the record's length. If it is nonzero, an empty member is appended so
    that the dropped byte is zero.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "member": pa.array(
                    (_to_gzip_member(record.as_py()) for record in batch["record"]),
                    pa.binary(),
                )
            }
        )


def write_warc(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write ``.warc.gz`` files to a new folder, with one gzip member per row of ``head`` and ``payload``.

    The folder is committed atomically, so retried tasks leave no partial files.
    """
    spark = records.sparkSession
    target = Folder(spark, path)
    if target.exists():
        raise FileExistsError(target.path)
    serialized = records.select(
        concat("head", coalesce("payload", lit(b"")), lit(RECORD_END)).alias("record")
    )
    members = serialized.mapInArrow(_compress_batches, "member binary").select(
        col("member").cast("string")
    )
    staging = OwnedFolder(Folder(spark, target.path.rpartition("/")[0]), "_writing-")
    with eager_shuffle_cleanup(spark):
        members.write.option("maxRecordsPerFile", records_per_file).text(
            staging.path, "none", lineSep="\0"
        )
    staging.change_suffix(".txt", ".warc.gz")
    staging.move_to(target)
