import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter

import pytest

from spindlecast.llm.warc import (
    archive_pages,
    index_pages,
    list_archives,
    read_archives,
    write_archives,
)
from spindlecast.llm.warc_format import (
    Chunk,
    MalformedArchiveError,
    read_chunks,
    write_record,
)
from tests.llm.support import generate_words, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic uncompressed archive that mimics the output of a third-party writer.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-record-id: <urn:a>\r\nWARC-Type: warcinfo\r\nNote: one\r\n two\r\n"
    b"content-length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"
    b"WARC/1.0\r\nWARC-Record-ID: <urn:b>\r\nContent-Type: application/http\r\nContent-Length: 24\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nhello\r\n\r\n"
)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_pages_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    long_html = "é😀\r\n\r\nWARC/1.1\r\n" + " ".join(
        generate_words(random.Random(1), 9000)
    )
    rows = [
        (7, "http://a/7", long_html),
        (3, "http://a/\r\nX: 1", long_html),
        (None, "u", long_html),
        (2, None, None),
        (5, "u", ""),
    ]
    rows += [(9, "u", "<p>"), (9, "u", "<p>"), (8, "u", "x" * 2000)]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "payload", "record_id", "original"
    )
    chunks = read_archives(
        archive_pages(pages, str(tmp_path / "out"), chunk_bytes=777), chunk_bytes=1000
    )
    refers_to = {7: 3, None: 3, 5: 2}
    expected = [
        (
            page_id,
            len(data),
            digest(data),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, data in (
            (page_id, (html or "").encode()) for page_id, _, html in rows
        )
    ]
    assert Counter(map(tuple, index_pages(chunks).drop("url").collect())) == Counter(
        expected
    )
    chunk_rows = chunks.orderBy("chunk_number").collect()
    first = next(
        row
        for row in chunk_rows
        if row.headers and row.headers.get("WARC-Page-ID") == "3"
    )
    assert (
        first.headers["WARC-Payload-Digest"] == f"sha1:{digest(long_html.encode())}"
        and "X" not in first.headers
    )
    payload = b""
    for row in (row for row in chunk_rows if row.record_id == first.record_id):
        payload += row.data
        assert (
            len(row.data) <= 1000
            and row.digest == digest(payload)
            and row.last == (payload == long_html.encode())
        )
    assert payload == long_html.encode()


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], PAGE_SCHEMA
    )
    index_df = index_pages(
        read_archives(archive_pages(pages, str(tmp_path / "out"), revisit_bytes=3))
    )
    assert {row.page_id: row.refers_to for row in index_df.collect()} == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }


def test_third_party_archive_round_trips_with_shuffled_duplicate_chunks(
    spark, tmp_path
):
    (tmp_path / "odd name 100%.warc").write_bytes(THIRD_PARTY_WARC)
    chunks = read_archives(list_archives(spark, str(tmp_path)), chunk_bytes=2)
    shuffled_df = chunks.union(chunks).repartition(5)
    assert (
        write_archives(shuffled_df, f"file://{tmp_path}/copy", file_bytes=1).count()
        == 2
    )
    rows = (
        read_archives(list_archives(spark, str(tmp_path / "copy")))
        .orderBy("record_id")
        .collect()
    )
    assert [(row.http_head, row.data) for row in rows] == [
        (None, b"a\r\n\r\nb"),
        (b"HTTP/1.0 200 OK\r\n\r\n", b"hello"),
    ]
    assert rows[0].headers["Note"] == "one two"
    with pytest.raises(FileExistsError):
        write_archives(chunks, str(tmp_path))


def test_empty_input_returns_no_records(spark, tmp_path):
    archives = archive_pages(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "out")
    )
    assert index_pages(read_archives(archives)).count() == 0


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk_data, n_chunks = bytes(65536), 1024
    tracemalloc.start()
    chunks = (
        Chunk("<urn:big>", index, {}, None, len(chunk_data) * n_chunks, chunk_data)
        for index in range(n_chunks)
    )
    with open(tmp_path / "big.warc.gz", "wb") as stream:
        write_record(next(chunks), chunks, stream)
    with gzip.open(tmp_path / "big.warc.gz") as stream:
        total_bytes = sum(
            len(chunk.data) for chunk in read_chunks(stream, len(chunk_data))
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total_bytes == len(chunk_data) * n_chunks and peak_bytes < total_bytes / 20


@pytest.mark.parametrize(
    "damaged",
    [THIRD_PARTY_WARC[:-7], THIRD_PARTY_WARC[:30], b"<html>" + THIRD_PARTY_WARC],
)
def test_malformed_archive_raises(damaged):
    with pytest.raises(MalformedArchiveError):
        list(read_chunks(io.BytesIO(damaged), 100))


def test_missing_chunk_raises():
    chunks = (Chunk("<urn:a>", index, {}, None, 3, b"x") for index in (0, 2))
    with pytest.raises(MalformedArchiveError, match="chunk 1"):
        write_record(next(chunks), chunks, io.BytesIO())
