"""Read and write WARC 1.1 records and archives in the IIPC Zstandard format.

An archive starts with a skippable frame containing a compression dictionary. Each record has its
own frame to allow random access, while the dictionary captures the markup shared between records.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# The magic number and layout of the dictionary frame's header, from the format's specification.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_RECORD = b"\r\n\r\n"

# Dictionary training fails with fewer samples and doesn't benefit from longer ones.
_MIN_SAMPLES = 8
_MAX_SAMPLE_BYTES = 1 << 17


def serialize_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or a revisit (no payload) if ``refers_to`` is set."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    digest = _payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    target_uri = _target_uri(page["page_id"], page["url"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], target_uri, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        original_uri = _target_uri(page["refers_to"], page["refers_to_url"])
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], original_uri, date, digest),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _END_OF_RECORD


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield records from an uncompressed stream. Raises `ValueError` if truncated or corrupt."""
    while version := stream.readline():
        fields = _read_header_fields(stream)
        block = io.BytesIO(stream.read(int(fields.get("content-length", 0))))
        if not version.startswith(b"WARC/") or stream.read(4) != _END_OF_RECORD:
            raise ValueError("A WARC record is cut short or malformed")
        block.readline()
        n_bytes = int(_read_header_fields(block)["content-length"])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        payload = block.read() if fields["warc-type"] == "response" else None
        if payload is not None and (len(payload), _payload_digest(payload)) != (
            n_bytes,
            digest,
        ):
            raise ValueError(
                f"The payload of {fields['warc-record-id']} fails its digest"
            )
        page_id = fields.get("page-id")
        refers_to = fields.get("refers-to-page-id")
        yield {
            "page_id": page_id and int(page_id),
            "payload_bytes": n_bytes,
            "payload_digest": digest,
            "record_type": fields["warc-type"],
            "refers_to": refers_to and int(refers_to),
            "url": fields["warc-target-uri"],
            "payload": payload,
        }


def start_archive(
    records: list[bytes], dictionary_bytes: int, level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on `records` and return its frame and a compressor that uses it."""
    samples = [record[:_MAX_SAMPLE_BYTES] for record in records]
    samples *= -(-_MIN_SAMPLES // len(samples))
    size = min(dictionary_bytes, max(1024, sum(map(len, samples)) // 10))
    dictionary = zstandard.train_dictionary(
        size, samples, k=256, d=8, f=18, level=level
    )
    compressed = zstandard.compress(dictionary.as_bytes(), level)
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    return (
        struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed,
        compressor,
    )


def open_archive(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Consume the archive's dictionary frame and return a decompressor for its records."""
    magic, size = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The archive doesn't open with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(file.read(size)))
    return zstandard.ZstdDecompressor(dict_data=dictionary)


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(page_id: int | None, url: str | None) -> str:
    return (
        quote(url, safe=punctuation)
        if url
        else f"urn:page:{'' if page_id is None else page_id}"
    )


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"
