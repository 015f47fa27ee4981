import base64
import hashlib
import io
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from reeltally.llm.kernels.warc_format import serialize_record, parse_records
from reeltally.llm.queries import archived_pages
from reeltally.llm.warc import (
    WarcSettings,
    fetch_records,
    read_index,
    read_warc,
    write_warc,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_dataset_rows,
    generate_text,
)
from tests.support import to_multiset

INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

# Synthetic pages: distinct text in a shared HTML template, plus a set of exact duplicates.
HTML_TEMPLATE = f"<html><nav>{generate_text(150, seed=1)}</nav><p>%s</p></html>"
PAGES = [(100 + n, HTML_TEMPLATE % generate_text(30, seed=n)) for n in range(300)]
DUPLICATE_PAGES = [(900 - n, "<p>not found</p>") for n in range(200)]


def create_pages_df(spark, rows, url="https://example.org/a b\r\nWARC-Type: forged"):
    docs_df = create_documents_df(spark, [(*row, url) for row in rows], ", url string")
    return docs_df.withColumnsRenamed({"doc_id": "page_id", "text": "html"})


def expected_records(rows, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    payloads_with_id = sorted(
        (row for row in payloads if row[0] is not None), reverse=True
    )
    min_id_by_payload = {payload: page_id for page_id, payload in payloads_with_id}
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            page_id not in (None, min_id_by_payload.get(payload))
            and len(payload) >= min_revisit_bytes
        )
        type_and_reference = (
            ("revisit", min_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_reference


def test_all_pages_round_trip(spark, tmp_path, either_scale):
    rows = EDGE_CASE_ROWS + DUPLICATE_PAGES
    output_dir = str(tmp_path / "a folder %20")
    write_warc(create_pages_df(spark, rows), output_dir)
    records_df = read_warc(spark, output_dir)
    assert to_multiset(records_df.select(*INDEX_COLUMNS)) == Counter(
        expected_records(rows)
    )
    stored_payloads = {
        bytes(row.payload)
        for row in records_df.where("record_type = 'response'").collect()
    }
    assert stored_payloads == {(html or "").encode() for _, html in rows}


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "abc"), (2, "abc"), (3, "abcd"), (4, "abcd")]
    write_warc(
        create_pages_df(spark, rows, url=None),
        str(tmp_path),
        WarcSettings(min_revisit_bytes=4),
    )
    records_df = read_warc(spark, str(tmp_path))
    assert to_multiset(records_df.select(*INDEX_COLUMNS)) == Counter(
        expected_records(rows, 4)
    )
    assert records_df.where("page_id = 2").first().url == "urn:page:2"


def test_archive_has_leading_zstd_dictionary_and_one_frame_per_record(spark, tmp_path):
    index = write_warc(
        create_pages_df(spark, PAGES).coalesce(1), str(tmp_path)
    ).collect()
    archive = (tmp_path / index[0].file).read_bytes()
    magic, dict_size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + dict_size])
    )
    frames = [archive[entry.offset :][: entry.n_bytes] for entry in index]
    assert b"".join(frames) == archive[8 + dict_size :]
    assert {zstandard.get_frame_parameters(frame).dict_id for frame in frames} == {
        dictionary.dict_id()
    }
    records = list(
        map(zstandard.ZstdDecompressor(dict_data=dictionary).decompress, frames)
    )
    assert all(record.startswith(b"WARC/1.1\r\n") for record in records)
    assert len(archive) < sum(len(zstandard.compress(record)) for record in records) / 2


def test_archives_roll_over_and_support_random_access(spark, tmp_path):
    settings = WarcSettings(archive_bytes=20_000, sample_bytes=30_000)
    write_warc(create_pages_df(spark, PAGES).coalesce(1), str(tmp_path), settings)
    assert len(list(tmp_path.glob("*.warc.zst"))) > 2
    assert to_multiset(
        read_warc(spark, str(tmp_path)).select(*INDEX_COLUMNS)
    ) == Counter(expected_records(PAGES))
    filtered_index_df = read_index(spark, str(tmp_path)).where("page_id in (100, 399)")
    fetched = fetch_records(filtered_index_df, str(tmp_path)).collect()
    assert {(row.page_id, row.payload.decode()) for row in fetched} == {
        PAGES[0],
        PAGES[-1],
    }


def test_task_retry_writes_identical_bytes_regardless_of_row_order(spark, tmp_path):
    captured_at = datetime(2020, 1, 1, tzinfo=UTC)
    for name, rows in (("first", PAGES), ("again", PAGES[::-1])):
        write_warc(
            create_pages_df(spark, rows).coalesce(1),
            str(tmp_path / name),
            captured_at=captured_at,
        )
    first_bytes, second_bytes = (
        archive.read_bytes() for archive in tmp_path.glob("*/*.warc.zst")
    )
    assert first_bytes == second_bytes


def test_handles_empty_input_and_rejects_existing_or_incomplete_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(create_pages_df(spark, []), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, PAGES), str(tmp_path))


def test_rejects_corrupted_records():
    page = {"page_id": 1, "url": None, "payload": b"hello", "refers_to": None}
    record = serialize_record(page, "2020-01-01T00:00:00Z")
    # Simulate corruption by truncating the record or altering its payload.
    for corrupted in (record[:-6], record.replace(b"hello", b"hullo")):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupted)))


def test_archived_pages_match_reference_on_sample_dataset(spark, medium_dir):
    expected = expected_records(
        read_dataset_rows(medium_dir, "pages", "page_id", "html")
    )
    assert to_multiset(
        archived_pages(spark, medium_dir).select(*INDEX_COLUMNS)
    ) == Counter(expected)
