"""Tests for WARC files and derived metadata and conversion records. All records, valid or malformed, are synthetic."""

import base64
import gzip
import hashlib
import json
import uuid

from shelfcast.llm import warc
from shelfcast.llm.derivatives import derive_records
from shelfcast.rows import create_local_df
from tests.llm.corpora import to_multiset, with_conflicting_columns

HTML = "<title>Caf&eacute;</title><script>x='<p>'</script><h1>Menü</h1><p>Tea &amp; <a href='/c?a=1&amp;b'>more  cake</a>"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_warc_record(record_number, block, record_type="response"):
    fields = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:test:{record_number}>",
        "WARC-Date: 2020-02-02T00:00:00Z",
        f"WARC-Target-URI: http://example.org/{record_number}",
        f"WARC-Block-Digest: {sha1(block)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.1", *fields]), block


def make_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 All right", *headers, "", ""]).encode() + body


def table(spark, records):
    return create_local_df(spark, records, "head string, block binary").coalesce(1)


def parse_header_fields(header):
    return dict(line.split(": ", 1) for line in header.split("\r\n")[1:])


def test_derived_records_are_linked_and_preserve_response_headers_and_digests(spark):
    header, block = make_warc_record(
        1,
        make_http_response(
            HTML.encode(),
            "Content-Type: text/html",
            "Set-Cookie: a",
            "Set-Cookie: b",
            "X-Long: c",
            " d",
        ),
    )
    metadata, conversion = derive_records(table(spark, [(header, block)])).collect()
    for row, sibling, record_type in (
        (metadata, conversion, "metadata"),
        (conversion, metadata, "conversion"),
    ):
        assert uuid.UUID(
            row.record_id.strip("<>")
        ).version == 5 and row.source_digest == sha1(block)
        assert parse_header_fields(row.head) == {
            "WARC-Type": record_type,
            "WARC-Record-ID": row.record_id,
            "WARC-Date": "2020-02-02T00:00:00Z",
            "WARC-Target-URI": "http://example.org/1",
            "WARC-Refers-To": "<urn:test:1>",
            "WARC-Concurrent-To": sibling.record_id,
            "Content-Type": (
                "application/json"
                if record_type == "metadata"
                else "text/plain; charset=utf-8"
            ),
            "WARC-Block-Digest": sha1(row.block),
            "Content-Length": str(len(row.block)),
        }
    assert conversion.block.decode() == "Menü\nTea & more cake"
    envelope = json.loads(metadata.block)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == parse_header_fields(header)
    assert envelope["Payload-Metadata"]["HTTP-Response-Metadata"] == {
        "Response-Message": {
            "Version": "HTTP/1.1",
            "Status": "200",
            "Reason": "All right",
        },
        "Headers": {
            "Content-Type": "text/html",
            "Set-Cookie": ["a", "b"],
            "X-Long": "c d",
        },
        "Entity-Length": len(HTML.encode()),
        "Entity-Digest": sha1(HTML.encode()),
        "HTML-Metadata": {
            "Head": {"Title": "Café"},
            "Links": [{"path": "A@/href", "url": "/c?a=1&b", "text": "more cake"}],
        },
    }


def test_converts_edge_case_responses(spark):
    compressed = gzip.compress("<p>grüß".encode("latin-1"))
    chunked = b"5;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    cases = [
        (
            make_http_response(
                chunked,
                "Transfer-Encoding: chunked",
                "Content-Encoding: gzip",
                "content-type: text/html; charset=ISO-8859-1",
            ),
            "grüß",
        ),
        (make_http_response(b"<meta charset=koi8-r>\xc4\xc1"), "да"),
        (
            make_http_response(
                b"not \xff zipped",
                "Content-Encoding: gzip",
                "Content-Type: text/html; charset=unknown",
            ),
            "not � zipped",
        ),
        (make_http_response(b"a <b>\n c", "Content-Type: text/plain"), "a <b>\n c"),
        (make_http_response(b"\x89PNG", "Content-Type: image/png"), None),
        (make_http_response(b"<p>long</p>" * 100_000), "\n".join(["long"] * 100_000)),
        (b"<p>no head at all", "no head at all"),
        (b"HTTP/1.1 304", ""),
        (b"", ""),
    ]
    records = [make_warc_record(i, block) for i, (block, _) in enumerate(cases)]
    records += [
        records[0],
        make_warc_record(50, b"GET /", "request"),
        (None, b"x"),
        ("WARC/1.0\nWARC-Type: response", None),
    ]
    rows = derive_records(with_conflicting_columns(table(spark, records))).collect()
    expected = [(f"<urn:test:{i}>", text) for i, (_, text) in enumerate(cases)] + [
        ("<urn:test:0>", "grüß"),
        (None, ""),
    ]
    assert [row.refers_to for row in rows if row.record_type == "metadata"] == [
        source_id for source_id, _ in expected
    ]
    converted = [
        (row.refers_to, row.block.decode())
        for row in rows
        if row.record_type == "conversion"
    ]
    assert converted == [
        (source_id, text) for source_id, text in expected if text is not None
    ]
    assert derive_records(table(spark, [])).collect() == []


def test_source_and_derived_records_round_trip_through_warc_files(spark, tmp_path):
    nested = b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n" + bytes(range(256))
    responses = table(
        spark,
        [
            make_warc_record(1, make_http_response(HTML.encode())),
            make_warc_record(2, nested),
            make_warc_record(3, b""),
        ],
    )
    records = responses.union(derive_records(responses).select("head", "block"))
    for compression in ("none", "gzip"):
        warc.write_warc(records, f"{tmp_path}/{compression} files", compression)
        assert to_multiset(
            warc.read_warc(spark, f"{tmp_path}/{compression} files")
        ) == to_multiset(records)


def test_reads_multi_member_gzip_with_malformed_and_truncated_records(spark, tmp_path):
    records = [
        make_warc_record(1, b"one"),
        ("WARC/1.0\r\nContent-Length: many", b""),
        make_warc_record(2, b"two"),
        make_warc_record(3, b"cut off"),
    ]
    members = [
        header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n" for header, block in records
    ]
    members = [b"stray bytes\n", *members[:-1], members[-1][:-8]]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    assert warc.read_warc(spark, str(tmp_path)).collect() == [
        *records[:-1],
        (records[-1][0], b"cut"),
    ]
