"""Tests for WARC round trips, chunked reads, and third-party or corrupt archives."""

import base64
import gzip
import io
import tracemalloc
from collections import Counter
from hashlib import sha1

import pytest

from haulbook.llm import frames, warc
from haulbook.llm.queries import warc_round_trip
from haulbook.llm.warc_format import WarcError, read_chunks, write_record
from tests.llm.corpora import count_rows, generate_text

PAGES_SCHEMA = "page_id long, url string, html string, payload string"
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
# Two synthetic third-party records in an older WARC version. The first has a folded header and no HTTP.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:a>\r\nNote: one\r\n two\r\n"
    b"content-length: 10\r\n\r\nWARC/1.0\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:b>\r\n"
    b"Content-Type: application/http\r\nContent-Length: 21\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhi\r\n\r\n"
)


def digest(data: bytes) -> str:
    return base64.b32encode(sha1(data).digest()).decode()


def test_round_trip_returns_every_page(spark, corpus):
    pages = spark.read.parquet(f"{corpus}/pages.parquet").collect()
    payloads = [(page.page_id, (page.html or "").encode()) for page in pages]
    expected = Counter()
    for page_id, payload in payloads:
        first_id = min(
            (i for i, other in payloads if other == payload and i is not None),
            default=None,
        )
        type_and_ref = (
            ("response", None) if first_id in (page_id, None) else ("revisit", first_id)
        )
        expected[page_id, len(payload), digest(payload), *type_and_ref] += 1
    records_df = warc_round_trip(spark, corpus)
    assert count_rows(records_df, *RESULT_COLUMNS) == expected
    assert records_df.filter(
        "record_type = 'response' AND NOT intact <=> true"
    ).isEmpty()


@pytest.mark.parametrize("few", [True, False])
def test_payloads_are_shuffled_only_with_many_duplicates(
    spark, configure, monkeypatch, capsys, few
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "_BROADCAST_BYTES", 1000 if few else 100)
    rows = [(i, None, f"<p>{min(i, 3)}</p>", "theirs") for i in range(6)]
    records_df = warc.plan_records(spark.createDataFrame(rows, PAGES_SCHEMA))
    records_df.explain()
    assert ("hashpartitioning" not in capsys.readouterr().out) == few
    expected = Counter((i, 3 if i > 3 else None) for i in range(6))
    assert count_rows(records_df, "page_id", "original.page_id") == expected


def test_chunks_reassemble_payloads_and_track_running_digest(spark, tmp_path):
    texts = [generate_text(1, 900), "\r\n\r\nWARC/1.1\r\n" * 50, "x" * 1000, ""]
    rows = [
        (i, f"http://example.org/é {i}\r\nA: b", text, "theirs")
        for i, text in enumerate(texts)
    ]
    output_dir = tmp_path / "with space"
    archives_df = warc.write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA), str(output_dir), archive_bytes=1
    )
    assert archives_df.count() == len(texts)
    payloads = {}
    for chunk in (
        warc.read_archives(archives_df, chunk_bytes=500)
        .orderBy("chunk_number")
        .collect()
    ):
        accumulated = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(accumulated),
            digest(accumulated),
        )
        assert len(chunk.data) <= 500 and chunk.is_last == (
            chunk.warc_headers is not None
        )
        assert "a" not in (chunk.warc_headers or {})
    assert sorted(payloads.values()) == sorted(text.encode() for text in texts)
    assert all(
        gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1\r\n")
        for f in output_dir.glob("*.gz")
    )


def test_small_payloads_are_not_deduplicated_and_orphan_files_are_ignored(
    spark, tmp_path
):
    rows = [(i, None, "tiny" if i < 2 else "large", None) for i in range(5)]
    warc.write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=5
    )
    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "stray.warc.gz").write_bytes(b"\x1f\x8b")
    chunks_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    actual = count_rows(warc.summarize_records(chunks_df), "page_id", "refers_to")
    assert actual == Counter([(0, None), (1, None), (2, None), (3, 2), (4, 2)])
    headers = {
        row[0]["warc-page-id"]: row[0]
        for row in chunks_df.select("warc_headers").collect()
    }
    assert headers["3"]["warc-refers-to"] == headers["2"]["warc-record-id"]


def test_reads_plain_and_gzipped_third_party_archives(spark, tmp_path):
    (tmp_path / "plain one.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    chunks_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    actual = count_rows(chunks_df, "record_id", "data", "warc_headers.note")
    assert actual == {
        ("<urn:a>", b"WARC/1.0\r\n", "one two"): 2,
        ("<urn:b>", b"hi", None): 2,
    }


@pytest.mark.parametrize(
    "damaged",
    [THIRD_PARTY_WARC[:-5], THIRD_PARTY_WARC[:40], b"junk\r\n", b"WARC/1.1\r\n\r\n"],
)
def test_corrupt_archive_raises_warc_error(damaged):
    with pytest.raises(WarcError):
        list(read_chunks(io.BytesIO(damaged), 100))


def test_large_record_is_streamed_with_bounded_memory():
    buffer = io.BytesIO()
    part = bytes(1 << 16)
    num_parts = 1 << 10
    tracemalloc.start()
    write_record(
        buffer,
        {"WARC-Type": "resource"},
        num_parts * len(part),
        (part for _ in range(num_parts)),
        6,
    )
    buffer.seek(0)
    cumulative_sizes = [
        chunk.bytes_so_far for chunk in read_chunks(gzip.open(buffer), len(part))
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cumulative_sizes[-1] == 64 << 20 and peak_bytes < 2 << 20
