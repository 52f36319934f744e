"""Write pages to WARC archives and read them back, reassembling segmented records.

A large record is split into a first segment and ``continuation`` records, which may span multiple
files. The reader groups segments by origin ID, sorts them by number, validates the total length and
decodes HTTP chunked transfer encoding. Only segmented records are shuffled. Corrupt records do not
fail the job and are never dropped: they are returned with an error code in ``problem``.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from draftwatch.llm.corpus import sanitize_utf8
from draftwatch.llm.tasks import BATCH_BYTES, map_partitions, map_slices
from draftwatch.llm.warc_format import (
    RECORD_END,
    format_record,
    encode_chunked,
    extract_http_payload,
    parse_records,
    parse_int64,
)
from draftwatch.operators.joins import skew_join
from draftwatch.session import materialize

HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
# WARC 1.1 profile URI for a revisit whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters that are not percent-encoded in the target URI.
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

# Mappings from column name to WARC header field.
TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
SEGMENT_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in TEXT_FIELDS),
        *(f"{name} long" for name in NUMBER_FIELDS),
        "file string, block binary",
    ]
)
CAPTURE_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_record string, "
    "file string, segments int, payload binary, payload_digest string, problem string"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive size settings: deduplication threshold, segment size and chunk size, in bytes.

    ``records_per_file * segment_bytes`` bounds the file size. Readers load whole files into memory.
    """

    min_revisit_bytes: int = 1000
    segment_bytes: int = 16_384
    chunk_bytes: int = 4096
    records_per_file: int = 8192


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write each (``page_id``, ``url``, ``html``) row to gzipped WARC files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    ID (nulls sort lowest, ties broken by URL) becomes the response and the rest become revisits.
    A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Duplicate
    rows produce duplicate records with the same record ID.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        coalesce(sanitize_utf8("url"), lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
        sha2(payload, 256).alias("content"),
    )
    hashed_pages = hashed_pages.withColumn(
        "key", unhex(md5(to_json(struct("page_id", "url", "content"))))
    )
    revisits = materialize(_find_revisits(hashed_pages, layout.min_revisit_bytes))
    responses = hashed_pages.drop("content").join(revisits, "key", "left_anti")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_batch(batch: pa.RecordBatch) -> tuple:
        return (
            [
                record
                for page in batch.to_pylist()
                for record in _build_page_records(page, warc_date, layout)
            ],
        )

    captures = responses.unionByName(revisits, allowMissingColumns=True)
    # The text writer preserves arbitrary bytes and commits output only from successful tasks.
    records = map_slices(captures, serialize_batch, "record binary").selectExpr(
        "string(record)"
    )
    writer = records.write.option("maxRecordsPerFile", layout.records_per_file)
    writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip", lineSep=RECORD_END.decode())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives at ``path`` into one row per logical record, with ``payload`` and SHA-1.

    The payload is null for revisits and for records with a ``problem``, which is one of
    ``damaged_record``, ``missing_segment``, ``conflicting_segments``, ``wrong_length``,
    ``broken_framing`` or ``wrong_digest``.
    """

    def parse_unsegmented(file_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return map(_to_capture_columns, _parse_files(file_batches, segments=False))

    def parse_segments(file_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            _records_to_columns(records, records[0])
            for records in _parse_files(file_batches, segments=True)
        )

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(path).select("path", "content")
    # Scanning the files twice is cheaper than persisting or shuffling the unsegmented records.
    reassembled = reassemble_segments(
        map_partitions(files, parse_segments, SEGMENT_SCHEMA)
    )
    decoded = map_slices(
        reassembled,
        lambda batch: _to_capture_columns(batch.to_pylist()),
        CAPTURE_SCHEMA,
    )
    return map_partitions(files, parse_unsegmented, CAPTURE_SCHEMA).union(decoded)


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate and concatenate each record's segments, which may come from different files."""
    metadata_cols = [
        *(name for name in TEXT_FIELDS if not name.endswith("_id")),
        "page_id",
        "file",
    ]
    grouped = segments.groupBy(
        coalesce("origin_id", "record_id").alias("record_id")
    ).agg(
        F.min(struct("segment_number", *metadata_cols)).alias("first"),
        sort_array(collect_set(struct("segment_number", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
    )
    segment_numbers = col("parts.segment_number")
    num_segments = size("parts")
    block = concat_ws("", col("parts.block").cast("array<string>")).cast("binary")
    has_gap = (array_min(segment_numbers) != 1) | (
        array_max(segment_numbers) != num_segments
    )
    error_code = (
        when(
            size(array_distinct(segment_numbers)) < num_segments, "conflicting_segments"
        )
        .when(has_gap | isnull("total_length"), "missing_segment")
        .when(octet_length("block") != col("total_length"), "wrong_length")
    )
    return grouped.withColumn("block", block).select(
        "record_id",
        "first.*",
        num_segments.alias("segments"),
        "block",
        error_code.alias("problem"),
    )


def index_captures(captures: DataFrame) -> DataFrame:
    """Deduplicate the output of ``read_archives`` and replace payloads with ``payload_bytes``.

    A revisit inherits the size and digest of its referenced response, whose page ID is returned as
    ``refers_to``. If there is no valid response, its ``problem`` is ``missing_response``.
    """
    payload_size = octet_length("payload").cast("long")
    index = materialize(
        captures.withColumn("payload_bytes", payload_size).drop("payload", "file")
    )
    response = F.min(struct("page_id", "payload_bytes", "payload_digest")).alias(
        "response"
    )
    valid_responses = index.filter(isnotnull("payload_digest"))
    response_lookup = valid_responses.groupBy(col("record_id").alias("target")).agg(
        response
    )

    is_revisit = col("record_type") == "revisit"
    join_key = when(is_revisit, col("refers_to_record")).otherwise(col("record_id"))
    joined = skew_join(
        index.distinct().withColumn("target", join_key),
        response_lookup,
        "target",
        "left",
    )
    referenced_response = when(is_revisit, col("response"))
    lookup_error = when(is_revisit & isnull("response"), "missing_response")
    return joined.select(
        "page_id",
        coalesce("payload_bytes", referenced_response["payload_bytes"]).alias(
            "payload_bytes"
        ),
        coalesce("payload_digest", referenced_response["payload_digest"]).alias(
            "payload_digest"
        ),
        "record_type",
        referenced_response["page_id"].alias("refers_to"),
        "url",
        "segments",
        coalesce("problem", lookup_error).alias("problem"),
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return revisit pages with the key of their ``response``, without shuffling payloads."""
    candidates = materialize(
        pages.filter(octet_length("payload") >= min_bytes).drop("payload")
    )
    response_key = F.max(struct("page_id", "url", "key"))["key"]
    joined = skew_join(
        candidates,
        candidates.groupBy("content").agg(response_key.alias("response")),
        "content",
    )
    return joined.filter(col("key") != col("response")).drop("content")


def _build_page_records(
    page: dict, warc_date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    """Yield a page's revisit record or its response record, segmented if necessary."""
    record_id = uuid.UUID(bytes=page["key"], version=3)
    common_fields = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], URL_SAFE_CHARS),
    }
    fields = {
        "WARC-Type": "response" if page["response"] is None else "revisit",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_fields,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["sha1"])),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["response"] is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = (
            f"<{uuid.UUID(bytes=page['response'], version=3).urn}>"
        )
        yield format_record(fields, HTTP_RESPONSE_HEADER)
        return

    block = HTTP_RESPONSE_HEADER + encode_chunked(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid.uuid5(record_id, str(segment_number)).urn}>",
                **common_fields,
                "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield format_record(fields, block[offset : offset + layout.segment_bytes])


def _parse_files(
    file_batches: Iterator[pa.RecordBatch], segments: bool
) -> Iterator[list[dict]]:
    """Yield size-bounded batches of segments, or of all other records if ``segments`` is False."""
    records, buffered_bytes = [], 0
    for file in (file for batch in file_batches for file in batch.to_pylist()):
        for fields, block in parse_records(file["content"]):
            record = {name: fields.get(field) for name, field in TEXT_FIELDS.items()}
            record |= {
                name: parse_int64(fields.get(field))
                for name, field in NUMBER_FIELDS.items()
            }
            origin_id = record["origin_id"] or record["record_id"]
            if (None not in (record["segment_number"], origin_id, block)) == segments:
                records.append(record | {"file": file["path"], "block": block})
                buffered_bytes += len(block or b"") + sum(map(len, fields.values()))
            if buffered_bytes >= BATCH_BYTES:
                yield records
                records, buffered_bytes = [], 0
    if records:
        yield records


def _to_capture_columns(records: list[dict]) -> list[Sequence]:
    """Decode unsegmented or reassembled records into columns matching ``CAPTURE_SCHEMA``."""
    passthrough_cols = [
        "record_id",
        "record_type",
        "page_id",
        "url",
        "refers_to_record",
        "file",
    ]
    segment_counts = [record.get("segments", 1) for record in records]
    return [
        *_records_to_columns(records, passthrough_cols),
        segment_counts,
        *zip(*map(_decode_record, records), strict=True),
    ]


def _records_to_columns(records: list[dict], column_names: Iterable[str]) -> list[list]:
    return [[record[name] for record in records] for name in column_names]


def _decode_record(record: dict) -> tuple[bytes | None, str | None, str | None]:
    """Decode and validate a logical record, returning ``(payload, digest, error_code)``."""
    block = record["block"]
    error_code = "damaged_record" if block is None else record.get("problem")
    if error_code or record["record_type"] == "revisit":
        return None, None, error_code
    is_http = (record["content_type"] or "").lower().startswith("application/http")
    payload = extract_http_payload(block) if is_http else block
    if payload is None:
        return None, None, "broken_framing"
    digest = hashlib.sha1(payload).digest()
    declared_digest = (record["declared_digest"] or "").lower()
    digest_encodings = _format_digest(digest).lower(), f"sha1:{digest.hex()}"
    if declared_digest.startswith("sha1:") and declared_digest not in digest_encodings:
        return None, None, "wrong_digest"
    return payload, digest.hex(), None


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()
