"""Read and write WARC archives as a table with one row per record ID and chunk number (see `warc_format.Chunk`).

Payloads are streamed between files and rows one chunk at a time, so tasks never buffer a whole record and a payload can
exceed Spark's 2 GB limit for a single value. Tasks access files through Arrow filesystems, so a location must be a path
shared by all executors or a URI such as `hdfs://...` or `s3://...`.
"""

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import count

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.llm.tables import stage
from spindlecast.llm.warc_format import (
    Chunk,
    MalformedArchiveError,
    read_chunks,
    write_record,
)
from spindlecast.sources.files import Files

CHUNK_BYTES = 32 * 1024
FILE_BYTES = 128 * 1024**2

_BATCH_BYTES = 4 * 1024**2
_BATCH_ROWS = 2048
_BUFFER_BYTES = 256 * 1024
_CHUNK_TYPES = {
    "record_id": (pa.string(), "string"),
    "chunk_number": (pa.int64(), "long"),
    "headers": (pa.map_(pa.string(), pa.string()), "map<string, string>"),
    "http_head": (pa.binary(), "binary"),
    "payload_bytes": (pa.int64(), "long"),
    "data": (pa.binary(), "binary"),
    "digest": (pa.string(), "string"),
    "last": (pa.bool_(), "boolean"),
}
_CHUNK_KEY = ["record_id", "chunk_number"]
_WRITTEN_COLUMNS = Chunk._fields[:-2]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """Return the `path` of every `.warc` and `.warc.gz` file under a directory or glob pattern."""
    files = spark.read.load(
        location,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(F.col("_metadata.file_path").alias("path"))


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the files in the `path` column into a chunk table, using one task per file.

    A corrupt file fails the job with an error that includes its path.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, file_path = _resolve_filesystem(path)
            with io.BufferedReader(
                fs.open_input_stream(file_path, compression=None), _BUFFER_BYTES
            ) as raw:
                stream = (
                    gzip.GzipFile(fileobj=raw, mode="rb")
                    if raw.peek(2).startswith(b"\x1f\x8b")
                    else raw
                )
                try:
                    yield from _batch_chunks(read_chunks(stream, chunk_bytes))
                except (MalformedArchiveError, EOFError, gzip.BadGzipFile) as error:
                    raise MalformedArchiveError(f"{path}: {error}") from error

    schema = ", ".join(
        f"{name} {spark_type}" for name, (_, spark_type) in _CHUNK_TYPES.items()
    )
    return (
        archives.select("path")
        .repartition(max(archives.count(), 1))
        .mapInArrow(read_partition, schema)
    )


def write_archives(
    chunks: DataFrame, folder: str, file_bytes: int = FILE_BYTES, in_order: bool = False
) -> DataFrame:
    """Write a chunk table to `.warc.gz` files in a new folder and return each file's `path` and `records` count.

    Chunks are repartitioned by record, deduplicated and sorted first. Set `in_order` to skip this when each partition
    already holds complete records in chunk order. Each file is written to a temporary path and renamed on completion,
    so a retried task overwrites its own output.
    """
    if Files(chunks.sparkSession, folder).exists(folder):
        raise FileExistsError(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            Chunk(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        fs, output_dir = _resolve_filesystem(folder)
        first_chunk = next(rows, None)
        for file_index in count():
            if first_chunk is None:
                return
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            )
            record_count = 0
            temp_path = f"{output_dir}/_{uuid.uuid4().hex}"
            fs.create_dir(output_dir)
            with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
                while first_chunk and stream.tell() < file_bytes:
                    write_record(first_chunk, rows, stream)
                    first_chunk, record_count = next(rows, None), record_count + 1
            fs.move(temp_path, f"{output_dir}/{file_name}")
            yield pa.record_batch(
                {"path": [f"{folder}/{file_name}"], "records": [record_count]}
            )

    chunks = chunks.select(*_WRITTEN_COLUMNS)
    if not in_order:
        chunks = (
            chunks.repartition("record_id")
            .dropDuplicates(_CHUNK_KEY)
            .sortWithinPartitions(*_CHUNK_KEY)
        )
    return stage(chunks.mapInArrow(write_partition, "path string, records long"))


def archive_pages(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the file manifest from `write_archives`.

    Payloads of at least `revisit_bytes` are deduplicated: the page with the lowest `page_id` (nulls last) becomes a
    response record and the others become revisit records that refer to it. A null `html` gives an empty payload and a
    missing `url` defaults to `about:blank`. Rows that match on all three columns share a record ID, but each is still
    written. Records are stamped with the current time, and large pages span multiple chunks. Other columns are ignored,
    and empty input produces no files.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    records = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    records = records.select(
        "*",
        F.sha2("payload", 256).alias("content"),
        F.length("payload").cast("long").alias("size"),
    )
    records = records.withColumn(
        "record_id", _name_based_urn(F.to_json(F.struct("page_id", "url", "content")))
    )
    candidates = stage(
        records.filter(F.col("size") >= revisit_bytes).select(
            "content", "page_id", "record_id", "url"
        )
    )
    original = F.min(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "record_id", "url")
    ).alias("original")
    originals = stage(
        candidates.groupBy("content")
        .agg(original, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits = candidates.join(originals, "content").filter(
        "record_id <> original.record_id"
    )
    records = records.join(
        stage(revisits.select("record_id", "original").distinct()), "record_id", "left"
    )
    return write_archives(
        _build_page_chunks(records, chunk_bytes), folder, in_order=True
    )


def index_pages(chunks: DataFrame) -> DataFrame:
    """Build a page index with one row per record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (a page ID) and `url`.
    Sizes and digests reflect the bytes actually read. A revisit record inherits them from the record it refers to, or
    gets nulls if that record is not in `chunks`.
    """
    boundary_chunks = chunks.filter("chunk_number = 0 OR last").selectExpr(
        "record_id",
        "chunk_number",
        "last",
        "payload_bytes",
        "digest",
        "try_cast(headers['WARC-Page-ID'] AS long) AS page_id",
        "headers['WARC-Type'] AS record_type",
        "headers['WARC-Target-URI'] AS url",
        "if(headers['WARC-Type'] = 'revisit', headers['WARC-Refers-To'], record_id) AS source_id",
    )
    staged_chunks = stage(boundary_chunks)
    sources = staged_chunks.groupBy(F.col("record_id").alias("source_id")).agg(
        F.max("page_id").alias("source_page_id"),
        F.max("payload_bytes").alias("payload_bytes"),
        F.expr("max(digest) FILTER (WHERE last) AS payload_digest"),
    )
    records = staged_chunks.filter("chunk_number = 0").select(
        "page_id", "record_type", "url", "source_id"
    )
    return records.join(stage(sources), "source_id", "left").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', source_page_id, NULL) AS refers_to",
        "url",
    )


def _build_page_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    is_revisit = F.col("original").isNotNull()
    warc_date = F.lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), _hex_to_base32(F.sha1("payload"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    sized_records = records.withColumn(
        "payload_bytes", F.when(is_revisit, 0).otherwise(F.col("size"))
    )
    chunks = sized_records.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(payload_bytes - 1, 0) DIV {chunk_bytes})) AS chunk_number",
    )
    is_first = F.col("chunk_number") == 0
    return chunks.withColumns(
        {
            "headers": F.when(
                is_first,
                F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())),
            ),
            "http_head": F.when(
                is_first, F.format_string(_HTTP_HEAD, "size").cast("binary")
            ),
            "data": F.expr(
                f"substring(payload, int(chunk_number) * {chunk_bytes} + 1, int(least(payload_bytes, {chunk_bytes})))"
            ),
        }
    )


def _name_based_urn(name: Column) -> Column:
    """Build a version 3 UUID URN from `name`, wrapped in angle brackets as WARC record IDs require."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(hex_string: Column) -> Column:
    """Convert a hex string to RFC 4648 base32.

    Every ten hex digits map to eight base32 digits. `conv` uses a different alphabet, so its output is translated.
    """
    groups = F.regexp_extract_all(hex_string, F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for `location`, mapping Hadoop's `s3a` scheme to Arrow's `s3`."""
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _batch_chunks(chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {name: arrow_type for name, (arrow_type, _) in _CHUNK_TYPES.items()}
    )
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk.data)
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
