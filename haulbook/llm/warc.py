"""Write WARC web archives and read them as a table of record chunks.

Each record becomes one row per payload chunk, keyed by record id and chunk number, and each row
carries the running payload digest. Tasks stream the archives, so a payload of any size needs only
one chunk in memory, and a record's last row summarizes the full payload without a shuffle.

Tasks access files through ``pyarrow.fs``, which supports shared mounts, HDFS and object stores.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulbook.distributed.joins import skew_join
from haulbook.llm.frames import broadcast_if_small, text_or_empty
from haulbook.llm.warc_format import format_header_block, read_chunks, write_record
from haulbook.sources import files
from haulbook.sources.scratch import materialize

CHUNK_BYTES = 1 << 16

_MANIFEST_NAME = "_archives"
_BATCH_BYTES = 8 << 20
_URI_SAFE_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
        "warc_headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
    }
)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@"))


def plan_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add each page's ``payload`` and, for revisit records, the ``original`` page id and URL.

    Only digests are grouped, and only duplicated digests are joined back. If these are small enough
    to broadcast, no payload is shuffled. Otherwise a hot key, such as a payload shared by a third
    of the pages, is combined map-side for the aggregation and split across partitions for the join.
    """
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    page_key = F.struct("page_id", "url")
    originals = (
        records.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min(F.when(F.isnotnull("page_id"), page_key)).alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    row_bytes = 160 + F.zeroifnull(F.octet_length("original.url"))
    originals = broadcast_if_small(materialize(originals, "originals"), row_bytes)
    joined = skew_join(records, originals, ["content"], "left")
    return joined.withColumn("original", F.nullif("original", page_key))


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARACTERS) if url else "about:blank"


def _record_id(content_hash: bytes, page_id: int | None, url: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{content_hash.hex()} {page_id} {url}')}>"


def _iter_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, memoryview]]:
    for batch in batches:
        for page, payload in zip(
            batch.drop_columns("payload").to_pylist(), batch["payload"]
        ):
            yield page, memoryview(payload.as_buffer())


def _write_page(
    out, page: dict, payload: memoryview, date: str, compression_level: int
) -> None:
    chunks = [
        payload[start : start + CHUNK_BYTES]
        for start in range(0, len(payload), CHUNK_BYTES)
    ]
    digest = hashlib.sha1()
    for chunk in chunks:
        digest.update(chunk)
    original = page["original"]
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["content"], page["page_id"], page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest.digest()).decode()}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        chunks = []
        warc_headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(page["content"], **original),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = [format_header_block("HTTP/1.1 200 OK", http_headers), *chunks]
    write_record(out, warc_headers, sum(map(len, block)), block, compression_level)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the archive paths.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id (ties broken by URL) becomes a response record, and the rest become revisit records
    with no payload. A page with a null id is never a revisit target. Duplicate rows produce
    duplicate records. Null HTML is written as an empty payload and a missing URL as
    ``about:blank``. Other columns are ignored, and empty input produces no archives.

    Each task attempt writes uniquely named files. Spark commits the manifest last and includes only
    successful attempts, so files orphaned by a lost executor are never read.
    """
    spark = pages.sparkSession
    output_dir = files.qualify_path(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = _iter_pages(batches)
        for first_page in page_iter:
            name = f"{uuid.uuid4().hex}.warc.gz"
            fs, path = _resolve_filesystem(f"{output_dir}/{name}")
            with fs.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as out:
                for page, payload in chain([first_page], page_iter):
                    _write_page(out, page, payload, date, compression_level)
                    if out.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"name": [name]})

    records = plan_records(pages, min_revisit_bytes)
    records.mapInArrow(write_partition, "name string").write.parquet(
        f"{output_dir}/{_MANIFEST_NAME}/names"
    )
    return list_archives(spark, output_dir)


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``path`` of each archive in a directory's manifest.

    If there is no manifest, list all WARC files under the directory recursively.
    """
    directory = files.qualify_path(spark, directory)
    if files.exists(spark, f"{directory}/{_MANIFEST_NAME}"):
        manifest = spark.read.schema("name string").parquet(
            f"{directory}/{_MANIFEST_NAME}/names"
        )
        return manifest.select(F.concat(F.lit(f"{directory}/"), "name").alias("path"))
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(directory, format="binaryFile", **options).select("path")


def _read_archive_chunks(uri: str, chunk_bytes: int) -> Iterator[tuple]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, compression=None) as source:
        stream = io.BufferedReader(source, 1 << 20)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = io.BufferedReader(
                pa.CompressedInputStream(stream, "gzip"), 1 << 20
            )
        yield from read_chunks(stream, chunk_bytes)


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives in the ``path`` column into a chunk table.

    Each task reads one archive. The output has a ``path`` column plus the fields of
    ``warc_format.Chunk``. A corrupt archive raises an error.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for chunk in _read_archive_chunks(path, chunk_bytes):
                rows.append((path, *chunk))
                buffered_bytes += len(chunk.data) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)

    paths = archives.select("path").dropna()
    partitioned_paths = paths.repartitionByRange(max(1, paths.count()), "path")
    return partitioned_paths.mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one summary row per record, built from its last chunk.

    ``payload_bytes`` and ``payload_digest`` are computed from the data read. For revisit records,
    they are the header values describing the full payload. ``intact`` indicates whether the payload
    matches its declared SHA-1, and is null for revisits and records with no declared SHA-1.
    """
    warc_headers = F.col("warc_headers")
    is_revisit = warc_headers["warc-type"] == "revisit"
    declared_digest = F.regexp_substr(
        warc_headers["warc-payload-digest"], F.lit("(?<=^sha1:)[A-Z2-7]{32}$")
    )
    declared_bytes = F.col("http_headers")["content-length"].try_cast("long")
    return chunks.where("is_last").select(
        warc_headers["warc-page-id"].try_cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.col("bytes_so_far"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("digest_so_far"))
        .alias("payload_digest"),
        warc_headers["warc-type"].alias("record_type"),
        warc_headers["warc-refers-to-page-id"].try_cast("long").alias("refers_to"),
        "record_id",
        warc_headers["warc-target-uri"].alias("url"),
        (F.col("chunk_number") + 1).alias("n_chunks"),
        F.when(~is_revisit, declared_digest == F.col("digest_so_far")).alias("intact"),
    )
