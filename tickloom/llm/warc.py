"""A content-addressed web archive.

The archive consists of two Parquet tables. ``payloads`` stores each distinct payload once, keyed by its SHA-256.
``headers`` stores the exact head of every record and the digest of its payload. Joining them reconstructs the records.
Payloads are bucketed by digest, so they are shuffled once on write and the join shuffles only the headers.
"""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    pmod,
    raise_error,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from tickloom.llm.columns import matches, null_to_empty
from tickloom.llm.frames import (
    Workspace,
    eager_shuffle_cleanup,
    salted_join,
    materialize,
)
from tickloom.llm.warc_files import get_header_field
from tickloom.sources.folders import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "Page-ID"
_PAYLOAD_SCHEMA = (
    "digest binary, payload binary, n_records long, last_ordinal long, n_shards int"
)


def _digest(payload: Column | str) -> Column:
    return unhex(sha2(payload, 256))


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page ID and digest, so a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(":", page_id, F.hex("digest")))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters in the URL, since they would break the header."""
    unsafe_chars = r"\x00-\x20\x7F"

    def percent_encode(token: Column) -> Column:
        return when(
            token.rlike(f"[{unsafe_chars}]"), concat(lit("%"), F.hex(token))
        ).otherwise(token)

    tokens = matches(
        coalesce(nullif(url, lit("")), lit("about:blank")),
        f"[{unsafe_chars}]|[^{unsafe_chars}]+",
    )
    return array_join(transform(tokens, percent_encode), "")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _build_page_headers(is_revisit: Column, captured_at: datetime) -> Column:
    payload_bytes = col("payload_bytes")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_bytes,
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("ordinal")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _target_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("last_ordinal"))),
        _PAGE_ID_HEADER: col("ordinal"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(payload_bytes),
    }
    return concat(_format_header("WARC/1.1", fields), http_header).cast("binary")


class PayloadArchive:
    """A write-once, read-many archive stored in a folder and built from either records or pages.

    Records that share a payload are split into shards of about ``shard_records`` to avoid join skew: even a payload
    shared by a third of all records is joined across many tasks. The bucket count equals the writing session's number
    of shuffle partitions. Spark reads bucketing metadata only from a catalog, so the payloads table is registered in
    the session catalog under a name derived from the path.
    """

    def __init__(self, spark: SparkSession, path: str, shard_records: int = 1000):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._shard_records = shard_records
        self._path = self._folder.path
        self._catalog_name = (
            "payloads_" + hashlib.sha256(self._path.encode()).hexdigest()[:16]
        )

    def payloads(self) -> DataFrame:
        """Return the ``digest``, ``payload`` and ``n_records`` of each distinct payload."""
        return self._spark.read.schema(_PAYLOAD_SCHEMA).parquet(
            f"{self._path}/payloads"
        )

    def headers(self) -> DataFrame:
        """Return the ``file``, ``ordinal``, ``head`` and ``digest`` of each record, without reading any payloads."""
        return self._spark.read.parquet(f"{self._path}/headers")

    def _n_buckets(self) -> int:
        return int(
            self._folder.settle(
                "buckets", self._spark.conf.get("spark.sql.shuffle.partitions")
            )
        )

    def _payloads_in_buckets(self) -> DataFrame:
        """Read ``payloads`` as a bucketed table, or as plain files if copied here without the bucket count marker."""
        if not self._folder.find("_buckets-*"):
            return self.payloads()
        location = f"{self._path}/payloads".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._catalog_name} ({_PAYLOAD_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) INTO {self._n_buckets()} BUCKETS LOCATION '{location}'"
        )
        return self._spark.table(self._catalog_name)

    def _store_payloads(self, df: DataFrame) -> None:
        """Deduplicate and write the payloads. They are compared byte for byte, so a hash collision fails the job."""
        if self._folder.find("{payloads,headers}"):
            raise FileExistsError(f"{self._path} already holds an archive")
        grouped = df.groupBy(_digest("payload").alias("digest")).agg(
            collect_set("payload").alias("contents"),
            count("*").alias("n_records"),
            F.max("ordinal").cast("long").alias("last_ordinal"),
        )
        collision_error = raise_error("two different payloads have the same SHA-256")
        deduplicated = grouped.select(
            "digest",
            when(size("contents") == 1, col("contents")[0])
            .otherwise(collision_error)
            .alias("payload"),
            "n_records",
            "last_ordinal",
            ceil(col("n_records") / self._shard_records).cast("int").alias("n_shards"),
        )
        writer = deduplicated.write.bucketBy(self._n_buckets(), "digest")
        with eager_shuffle_cleanup(self._spark):
            writer.saveAsTable(
                self._catalog_name,
                "parquet",
                path=f"{self._path}/payloads",
                compression="zstd",
            )

    def _store(
        self, df: DataFrame, head: Column, digest: Column, **payload_metadata: Column
    ) -> PayloadArchive:
        """Write both tables. ``head`` and ``digest`` may use ``payload_metadata`` and the matching ``payloads`` row."""
        self._store_payloads(df)
        with Workspace() as workspace, eager_shuffle_cleanup(self._spark):
            with_digests = workspace.save(
                df.withColumns({"digest": _digest("payload"), **payload_metadata}).drop(
                    "payload"
                )
            )
            joined = salted_join(
                with_digests,
                self.payloads().drop("payload"),
                ["digest"],
                ["file", "ordinal"],
            )
            shard = pmod(F.hash("file", "ordinal"), "n_shards").alias("shard")
            headers = joined.select(
                "file", "ordinal", head.alias("head"), digest.alias("digest"), shard
            )
            headers.write.parquet(f"{self._path}/headers", compression="zstd")
        return self

    def store_records(self, records: DataFrame) -> PayloadArchive:
        """Store records as returned by ``read_warc``. Null payloads are stored as empty and duplicate rows are kept."""
        df = records.select(
            "file", "ordinal", "head", coalesce("payload", lit(b"")).alias("payload")
        )
        return self._store(df, col("head"), col("digest"))

    def store_pages(
        self, pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 1000
    ) -> PayloadArchive:
        """Store one record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 encoded HTML as the payload.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ``page_id``
        becomes a response record and the others become revisit records that reference it. Pages with smaller payloads
        all become responses, but their payloads are still deduplicated.

        A null ``html`` is treated as empty, a null or empty ``url`` becomes ``about:blank``, and a null ``page_id``
        sorts lowest. Duplicate rows each get a record, so all rows that tie for the largest ``page_id`` are responses.
        Other columns are ignored, and payloads are never truncated.
        """
        df = pages.select(
            lit(None).cast("string").alias("file"),
            col("page_id").cast("long").alias("ordinal"),
            "url",
            null_to_empty("html").cast("binary").alias("payload"),
        )
        is_revisit = (col("payload_bytes") >= min_revisit_bytes) & ~col(
            "ordinal"
        ).eqNullSafe(col("last_ordinal"))
        head = _build_page_headers(is_revisit, captured_at)
        digest = when(~is_revisit, col("digest"))
        return self._store(
            df, head, digest, payload_bytes=length("payload"), sha1=sha1("payload")
        )

    def records(self) -> DataFrame:
        """Return the ``file``, ``ordinal``, ``head`` and ``payload`` of every record, exactly as it was stored.

        Each payload is joined to its first shard of records within its own bucket, and is replicated only for
        additional shards. Payloads are verified against their digests; a missing or corrupt payload fails the job.
        """
        headers = self.headers()
        digest = col("digest")
        shard = col("shard")
        with_digests = headers.filter(digest.isNotNull())
        hot_payloads = self.payloads().filter(col("n_shards") > 1)
        bucketed = self._payloads_in_buckets().select("digest", "payload").hint("merge")
        extra_shards = explode(sequence(lit(1), col("n_shards") - 1)).alias("shard")
        replicated = hot_payloads.select("digest", "payload", extra_shards).hint(
            "merge"
        )
        first_shards = with_digests.filter(shard == 0).join(bucketed, "digest", "left")
        joined = first_shards.unionByName(
            with_digests.filter(shard > 0).join(replicated, ["digest", "shard"], "left")
        )
        integrity_error = raise_error(
            concat(lit("missing or damaged payload "), F.hex(digest))
        )
        payload = when(_digest("payload") == digest, col("payload")).otherwise(
            integrity_error
        )
        header_only = headers.filter(digest.isNull()).select(
            "file", "ordinal", "head", lit(b"")
        )
        return joined.select("file", "ordinal", "head", payload.alias("payload")).union(
            header_only
        )


def page_captures(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per page record.

    Sizes and SHA-1 digests are computed from the bytes that were read. A revisit inherits them from the response it
    references; they are null if that response is not in ``records``.
    """
    captures = records.select(
        get_header_field(_PAGE_ID_HEADER).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        get_header_field("WARC-Type").alias("record_type"),
        coalesce(
            get_header_field("WARC-Refers-To"), get_header_field("WARC-Record-ID")
        ).alias("response_id"),
    )
    captures = materialize(captures, "captures")
    responses = captures.filter(col("record_type") == "response")
    revisits = captures.filter(col("record_type") == "revisit").select(
        "page_id", "record_type", "response_id"
    )
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = salted_join(revisits, targets, ["response_id"], ["page_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")
