"""Derive JSON ``metadata`` records (WAT) and plain-text ``conversion`` records (WET) from WARC responses.

Both reference the source response via ``WARC-Refers-To`` and each other via ``WARC-Concurrent-To``. The metadata keeps
the response's WARC and HTTP headers, including declared digests, alongside recomputed digests so that corruption stays
detectable. Each response is converted within its input partition, without a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.html_blocks import parse_attributes, parse_page, plain_text
from shelfcast.llm.warc import build_head, get_header_field, record_id
from shelfcast.llm.workers import (
    iter_utf8_bytes,
    as_strings,
    to_record_batches,
    ship_package,
)
from shelfcast.rows import explode_rows

_DERIVED_SCHEMA = pa.schema(
    {
        "head": pa.string(),
        "digest": pa.string(),
        "metadata": pa.binary(),
        "conversion": pa.binary(),
    }
)

_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]{1,8})(?:;[^\n]*|[ \r]*)\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


def _sha1_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _parse_head(head: str) -> tuple[str, dict[str, str | list[str]]]:
    """Parse the start line and header fields, preserving case. A repeated field maps to a list of all its values."""
    start_line, *lines = _HEADER_CONTINUATION.sub(" ", head).split("\n")
    fields: dict[str, list[str]] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            fields.setdefault(name.strip(), []).append(value.strip())
    return start_line.strip(), {
        name: values if values[1:] else values[0] for name, values in fields.items()
    }


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def _decode_entity(entity: bytes, content_type: str, content_encoding: str) -> str:
    """Decode the HTTP body. Decompression errors are ignored, as crawlers often decompress it but keep the header."""
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        with suppress(zlib.error):
            entity = zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(entity)
    if charset_match := _CHARSET.search(content_type) or _CHARSET.search(
        entity[:1024].decode("latin-1")
    ):
        with suppress(LookupError, UnicodeError):
            return entity.decode(charset_match[1], "replace").removeprefix(
                "\N{BYTE ORDER MARK}"
            )
    return entity.decode("utf-8-sig", "replace")


def _parse_http_response(block: bytes) -> tuple[dict, str | None]:
    """Return the metadata and text of an HTTP response. The text is None unless the body is HTML or plain text."""
    head_end = _HEAD_END.search(block).end() if block.startswith(b"HTTP/") else 0
    status_line, headers = _parse_head(block[:head_end].decode("latin-1"))
    normalised_headers = {
        name.lower(): (value if isinstance(value, str) else value[-1]).lower()
        for name, value in headers.items()
    }
    entity = (
        _decode_chunked_body(block[head_end:])
        if "chunked" in normalised_headers.get("transfer-encoding", "")
        else block[head_end:]
    )
    metadata = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), status_line.split(maxsplit=2))
        ),
        "Headers": headers,
        "Entity-Length": len(entity),
        "Entity-Digest": _sha1_digest(entity),
    }
    content_type = normalised_headers.get("content-type", "text/html")
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return metadata, None
    content = _decode_entity(
        entity, content_type, normalised_headers.get("content-encoding", "")
    )
    if content_type.startswith("text/plain"):
        return metadata, content
    page = parse_page(content)
    links = (
        (parse_attributes(attributes).get("href"), "".join(texts))
        for attributes, texts in page.links
    )
    metadata["HTML-Metadata"] = {
        "Head": {"Title": page.title},
        "Links": [
            {"path": "A@/href", "url": plain_text(url), "text": plain_text(text)}
            for url, text in links
            if url
        ],
    }
    return metadata, "\n".join(block.text for block in page.blocks)


def _derive_record(head: str, block: bytes) -> tuple[str, str, bytes, bytes | None]:
    version, warc_headers = _parse_head(head)
    http_metadata, text = _parse_http_response(block)
    payload = {
        "Actual-Content-Length": len(block),
        "Block-Digest": _sha1_digest(block),
        "HTTP-Response-Metadata": http_metadata,
    }
    envelope = {
        "Format": version,
        "WARC-Header-Metadata": warc_headers,
        "Payload-Metadata": payload,
    }
    conversion = None if text is None else text.encode(errors="replace")
    return (
        head,
        payload["Block-Digest"],
        json.dumps({"Envelope": envelope}).encode(),
        conversion,
    )


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    derived_rows = (
        row
        for batch in batches
        for row in map(
            _derive_record, as_strings(batch["head"]), iter_utf8_bytes(batch["block"])
        )
    )
    return to_record_batches(
        derived_rows,
        _DERIVED_SCHEMA,
        lambda row: sum(len(value or "") for value in row),
    )


def derive_records(records_df: DataFrame) -> DataFrame:
    """Return a metadata record per response, followed by a conversion record if the payload is HTML or plain text.

    The output has ``head``, ``block``, ``record_type``, ``record_id``, ``refers_to``, ``target_uri`` and
    ``source_digest``, the recomputed digest of the response block. Non-response records and records with a null head
    are skipped. A null block is treated as empty, and header fields missing from the response are omitted. Responses
    are not deduplicated. Extra columns are ignored.
    """
    ship_package(records_df.sparkSession)
    responses_df = records_df.where(
        F.lower(get_header_field("head", "WARC-Type")) == "response"
    ).select("head", "block")
    derived_df = responses_df.mapInArrow(
        _derive_batches, from_arrow_schema(_DERIVED_SCHEMA)
    )
    with_ids_df = derived_df.withColumns(
        {
            f"{record_type}_id": F.when(
                F.col(record_type).isNotNull(),
                record_id(F.lit(record_type), F.col("head"), F.col("digest")),
            )
            for record_type in ("metadata", "conversion")
        }
        | {
            "refers_to": get_header_field("head", "WARC-Record-ID"),
            "target_uri": get_header_field("head", "WARC-Target-URI"),
            "date": get_header_field("head", "WARC-Date"),
        }
    )
    record_specs = (
        ("metadata", "conversion", "application/json"),
        ("conversion", "metadata", "text/plain; charset=utf-8"),
    )
    explode_expr = explode_rows(
        {
            "record_type": record_type,
            "record_id": F.col(f"{record_type}_id"),
            "sibling_id": F.col(f"{sibling_type}_id"),
            "content_type": content_type,
            "block": F.col(record_type),
        }
        for record_type, sibling_type, content_type in record_specs
    )
    warc_headers = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Concurrent-To": F.col("sibling_id"),
        "Content-Type": F.col("content_type"),
    }
    exploded_df = with_ids_df.select(
        "refers_to", "target_uri", "date", "digest", explode_expr
    ).where(F.col("block").isNotNull())
    return exploded_df.select(
        "record_type",
        "record_id",
        "refers_to",
        "target_uri",
        F.col("digest").alias("source_digest"),
        build_head(warc_headers, F.col("block")).alias("head"),
        "block",
    )
