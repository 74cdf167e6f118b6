"""Read and write deduplicated WARC 1.1 archives, where duplicate payloads are stored as revisit records."""

import base64
import gzip
import hashlib
import io
import string
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import Batches, make_arrow_udf
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import first_per_key
from millrace.plans.lineage import materialize
from millrace.sources.folders import Folder

# Defined by the WARC standard: the version line and the revisit profile for identical payloads.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets of Spark's `conv` and of RFC 4648, respectively.
_PLAIN_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Maps the reader's output columns to WARC header fields. Page-ID is an extension field.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_id": "warc-refers-to",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "payload_digest": "warc-payload-digest",
}

_GZIP_MAGIC, _GZIP_LEVEL = b"\x1f\x8b", 4
_RECORDS_PER_BATCH = 256


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, converting 40 bits at a time."""
    sha1 = F.sha1(payload)
    digits = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*digits), _PLAIN_DIGITS, _BASE32_DIGITS)


def _record_id(*key_cols: str) -> Column:
    """Build a name-based UUID that is deterministic across task retries."""
    key_hash = F.md5(F.to_json(F.struct(*key_cols)))
    return F.regexp_replace(
        key_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: str | None) -> str:
    return quote(url, string.punctuation) if url else "about:blank"


def _serialize_record(capture: dict, warc_date: str, content_type: str) -> bytes:
    payload = capture["payload"]
    is_revisit = capture["original_id"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{capture['digest']}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": capture["original_id"],
            "WARC-Refers-To-Target-URI": _target_uri(capture["original_url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """Gzip a single record and drop the trailing zero byte, which the text writer restores as its line separator.

    A gzip member ends with the high byte of its uncompressed size. If that is nonzero, an empty member is appended.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Map each record with a duplicate payload to the ID and URL of the response that stores it."""
    originals = (
        headers.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "record_id", "url")).alias("original"),
            F.count("*").alias("captures"),
        )
        .filter(F.col("captures") > 1)
        .select(
            "digest",
            F.col("original.record_id").alias("original_id"),
            F.col("original.url").alias("original_url"),
        )
    )
    duplicates = lookup_join(
        headers.select("digest", "record_id"), originals, ["digest"], "inner"
    )
    return (
        duplicates.filter(F.col("record_id") != F.col("original_id"))
        .drop("digest")
        .distinct()
    )


def write_archives(
    captures: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
    records_per_file: int = 5_000,
) -> None:
    """Write one record per row (`page_id`, `url`, `payload`) to `.warc.gz` files in the new directory `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the highest `page_id` becomes the
    response and the rest become revisits. Only headers are shuffled by digest to find duplicates. Each record gets
    new headers, dated `captured_at` (default: now), and is compressed separately. Spark's writer commits the files,
    so task retries leave no partial output.

    Null payloads are written as empty, and long payloads are not truncated. Null or empty URLs become `about:blank`,
    and characters not allowed in a header are percent-encoded. A null `page_id` sorts lowest, and the highest record
    ID breaks ties. Fully duplicate rows are all written, as identical records. Other columns are ignored.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    records = captures.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    ).withColumn("record_id", _record_id("page_id", "url", "digest"))
    headers = materialize(
        records.filter(F.octet_length("payload") >= min_revisit_bytes).drop("payload")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def to_gzip_members(rows: pa.Array) -> pa.Array:
        serialized = (
            _serialize_record(row.as_py(), warc_date, content_type) for row in rows
        )
        return pa.array(map(_gzip_without_trailing_zero, serialized), pa.binary())

    resolved = lookup_join(records, _find_revisits(headers), ["record_id"])
    lines = resolved.select(
        make_arrow_udf(to_gzip_members, "binary")(F.struct(*resolved.columns)).cast(
            "string"
        )
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="none", lineSep="\0"
    )

    output_dir = Folder(captures.sparkSession, path)
    for filename in output_dir.names():
        if filename.endswith(".txt"):
            output_dir.rename(filename, f"{filename.removesuffix('.txt')}.warc.gz")


def _parse_records(archive: BinaryIO, file_path: str) -> Iterator[dict]:
    for version_line in filter(bytes.strip, archive):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"{file_path} holds something other than WARC records.")
        fields = {}
        while line := archive.readline().strip():
            field, _, value = line.decode(errors="replace").partition(":")
            fields[field.lower()] = value.strip()
        block = archive.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError(f"{file_path} ends inside a record.")
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        payload = None if fields.get("warc-type") == "revisit" else block
        yield {
            column: fields.get(field) for column, field in _HEADER_COLUMNS.items()
        } | {"payload": payload}


def _parse_files(batches: Batches) -> Batches:
    schema = pa.schema(
        dict.fromkeys(_HEADER_COLUMNS, pa.string()) | {"payload": pa.binary()}
    )
    for batch in batches:
        for file_path, content_scalar in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            content = content_scalar.as_py()
            archive = (
                gzip.open(io.BytesIO(content))
                if content.startswith(_GZIP_MAGIC)
                else io.BytesIO(content)
            )
            for records in batched(
                _parse_records(archive, file_path), _RECORDS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(records, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files into one row per record, using one task per file.

    Each row has the main header fields and the `payload`, which is null for revisits. Corrupt files raise an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    schema = ", ".join(
        [*(f"{column} string" for column in _HEADER_COLUMNS), "payload binary"]
    )
    parsed_cols = {
        "page_id": F.col("page_id").try_cast("bigint"),
        "captured_at": F.col("captured_at").try_cast("timestamp"),
        "payload_digest": F.substring_index("payload_digest", ":", -1),
    }
    return (
        files.select("path", "content")
        .mapInArrow(_parse_files, schema)
        .withColumns(parsed_cols)
    )


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `inherited` columns from its original response, whose `page_id` is added as `refers_to`.

    Unmatched revisits get nulls. Other records are unchanged, with a null `refers_to`. `records` is materialized
    first, so replace the payload with the derived columns you need before calling this.
    """
    records = materialize(records.drop("refers_to"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    ref_ids = revisits.select(F.col("refers_to_id").alias("record_id")).distinct()
    originals = first_per_key(
        non_revisits.join(ref_ids, "record_id", "left_semi"), ["record_id"], ["page_id"]
    ).select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *inherited,
    )
    resolved = lookup_join(revisits.drop(*inherited), originals, ["refers_to_id"])
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
