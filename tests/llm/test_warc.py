import gzip
import hashlib

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from draftwatch.llm import queries
from draftwatch.llm.warc import (
    HTTP_RESPONSE_HEADER,
    ArchiveLayout,
    index_captures,
    read_archives,
    write_archives,
)
from draftwatch.llm.warc_format import (
    RECORD_END,
    format_record,
    encode_chunked,
    extract_http_payload,
    parse_records,
)
from tests.llm.support import edge_case_rows, with_clashing_columns
from tests.support import assert_rows, make_df, sample_vault_path

HTTP_MESSAGE = HTTP_RESPONSE_HEADER + encode_chunked(
    b"\xff\x00 a payload of some length", 7
)


def pages_table(spark, rows):
    return make_df(spark, rows, page_id="bigint", url="string", html="string")


def captures_by_sql(parquet_glob):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW pages AS SELECT * FROM read_parquet('{parquet_glob}')"
        )
        return conn.sql(queries.PAGE_CAPTURES_SQL).fetchall()


def make_warc_record(
    record_id, block, segment_number=None, total_length=None, **fields
):
    """Build a WARC record or record segment as a third-party writer might format it."""
    is_continuation = segment_number is not None and segment_number > 1
    headers = {
        "warc-type": "continuation" if is_continuation else "response",
        "WARC-Record-ID": (
            f"{record_id}-{segment_number}" if is_continuation else record_id
        ),
        "WARC-Segment-Origin-ID": record_id if is_continuation else None,
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
        "Content-Type": (
            None if is_continuation else "application/http;\r\n msgtype=response"
        ),
    }
    extra_headers = {key.replace("_", "-"): value for key, value in fields.items()}
    return format_record(headers | extra_headers, block) + RECORD_END


def test_query_matches_sql_on_sample_data(spark):
    location = sample_vault_path("sf0.01")
    expected = captures_by_sql(f"{location}/pages.parquet")
    assert_rows(queries.archived_pages(spark, location), expected)


def test_query_matches_sql_with_duplicate_payloads(spark, tmp_path):
    payloads = ["é" * 500, "x" * 999, "long " * 9000, None, ""]
    rows = [(n, f"page:{n}", payloads[n % 5]) for n in range(40)]
    pages_table(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected = captures_by_sql(f"{tmp_path}/pages.parquet/*.parquet")
    assert_rows(queries.archived_pages(spark, str(tmp_path)), expected)
    assert sum(row[3] == "revisit" for row in expected) == 14


def test_edge_case_pages_round_trip_with_segments_across_files(spark, tmp_path):
    rows = [(page_id, None, html) for page_id, html in edge_case_rows()]
    rows.append((50, "page:a b\r\nWARC-Type: ü", "\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 9))
    layout = ArchiveLayout(segment_bytes=501, chunk_bytes=13, records_per_file=40)
    write_archives(
        with_clashing_columns(pages_table(spark, rows)), f"{tmp_path}/out", layout
    )
    captures = read_archives(spark, f"{tmp_path}/out")
    payloads = {(page_id, (html or "").encode()) for page_id, _, html in rows}
    assert {(row.page_id, bytes(row.payload)) for row in captures.collect()} == payloads

    index = index_captures(captures)
    expected = [
        (n, len(body), hashlib.sha1(body).hexdigest(), None) for n, body in payloads
    ]
    assert_rows(
        index.select("page_id", "payload_bytes", "payload_digest", "problem"), expected
    )
    assert max(row.segments for row in index.collect()) > 10 * layout.records_per_file
    assert (
        index.filter("page_id = 50").first().url
        == "page:a%20b%0D%0AWARC-Type:%20%C3%BC"
    )


def test_classifies_each_corruption_type(spark, tmp_path):
    # Every record except the first is intentionally corrupted.
    head = HTTP_MESSAGE[:40]
    middle = HTTP_MESSAGE[40:110]
    tail = HTTP_MESSAGE[110:]
    total = len(HTTP_MESSAGE)
    plain_records = [
        make_warc_record("whole", tail, 3, total),
        make_warc_record("whole", middle, 2),
        b"stray bytes\r\n",
    ]
    gzip_records = [
        make_warc_record("whole", middle, 2),
        make_warc_record("whole", head, 1),
    ]
    gzip_records += [
        make_warc_record("gap", head, 1),
        make_warc_record("gap", tail, 3, total),
        make_warc_record("unfinished", head, 1),
    ]
    gzip_records += [
        make_warc_record("short", head, 1),
        make_warc_record("short", tail, 2, total),
    ]
    gzip_records += [
        make_warc_record("rival", head, 1),
        make_warc_record("rival", middle, 2, total),
        make_warc_record("rival", tail, 2),
    ]
    gzip_records += [make_warc_record("framing", HTTP_MESSAGE[:-9])]
    gzip_records += [
        make_warc_record("digest", HTTP_MESSAGE, WARC_Payload_Digest="sha1:A")
    ]
    gzip_records += [
        make_warc_record("orphan", b"", warc_type="revisit", WARC_Refers_To="gap")
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join(plain_records) + make_warc_record("cut", HTTP_MESSAGE)[:-20]
    )
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))

    captures = read_archives(spark, str(tmp_path))
    assert dict(captures.select("record_id", "problem").collect()) == {
        "whole": None,
        None: "damaged_record",
        "cut": "damaged_record",
        "gap": "missing_segment",
        "unfinished": "missing_segment",
        "short": "wrong_length",
        "rival": "conflicting_segments",
        "framing": "broken_framing",
        "digest": "wrong_digest",
        "orphan": None,
    }
    assert_rows(
        captures.select("payload").dropna(), [(b"\xff\x00 a payload of some length",)]
    )
    orphan = index_captures(captures).filter("record_type = 'revisit'").first()
    assert orphan.problem == "missing_response"


def test_truncated_gzip_file_preserves_complete_records():
    # The second gzip member is intentionally truncated.
    archive = (
        gzip.compress(make_warc_record("first", b"1"))
        + gzip.compress(make_warc_record("second", HTTP_MESSAGE))[:-30]
    )
    assert [block for _, block in parse_records(archive)] == [b"1", None]


@settings(deadline=None)
@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        extract_http_payload(HTTP_RESPONSE_HEADER + encode_chunked(payload, chunk_size))
        == payload
    )


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            HTTP_RESPONSE_HEADER
            + b"A;name=x\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n",
            b"0123456789",
        ),
        (b"HTTP/1.1 200 OK\ntransfer-encoding: Chunked\nAge: 1\n\n2\nab\n0\n\n", b"ab"),
        (
            b"HTTP/1.1 200 OK\r\n\r\nTransfer-Encoding: chunked",
            b"Transfer-Encoding: chunked",
        ),
        (HTTP_RESPONSE_HEADER + b"5\r\nab\r\n0\r\n", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_extract_http_payload_handles_framing_variants(message, payload):
    assert extract_http_payload(message) == payload


def test_empty_table_produces_empty_archives(spark, tmp_path):
    write_archives(pages_table(spark, []), f"{tmp_path}/out")
    assert index_captures(read_archives(spark, f"{tmp_path}/out")).collect() == []
