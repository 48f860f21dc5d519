"""Read and write web archives (WARC 1.1) as a table of chunks, so that no task buffers a whole record.

Executors read and write the files directly through PyArrow file systems. Each record is a separate gzip member, so
files are splittable at any record boundary.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha1,
    spark_partition_id,
    substring,
    when,
)

from nightaudit.llm.tables import Workspace, join_groups, materialize_result
from nightaudit.llm.texts import arrow_schema, as_bytes
from nightaudit.sources.storage import Storage

CHUNK_BYTES = 1 << 15
SPLIT_BYTES = 1 << 24
BATCH_BYTES = 1 << 22
MAX_HEADER_LINE_BYTES = 1 << 20
GZIP_LEVEL = 1
GZIP_FORMAT = 31
GZIP_MAGIC = b"\x1f\x8b"

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="

SPLIT_SCHEMA = "path string, offset long, length long"
CHUNK_SCHEMA = """record_id string, chunk_number long, is_last boolean, record_type string, target_uri string,
    page_id long, refers_to string, bytes_so_far long, digest_so_far string, data binary"""


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the splits for ``read_chunks``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest page id gets the response record and the
    others get a revisit record with no payload. A null html becomes an empty payload, a null url becomes
    ``about:blank``, and a null page id sorts lowest. Duplicate rows produce duplicate records. ``date`` is the capture
    time, e.g. 2024-06-07T00:00:00Z.

    Each task writes to a hidden temporary file and renames it on completion. The final name and content depend only on
    the call and the partition, so task retries are idempotent. Other files in the folder are left unchanged.
    """
    spark = pages.sparkSession
    storage = Storage(spark, folder)
    storage.make_folder(storage.root)
    root, run_id = storage.root, uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        if first_row := next(rows, None):
            path = f"{root}/{run_id}-{first_row['partition']:05}.warc.gz"
            filesystem, temp_path = _open_location(f"{root}/.{uuid.uuid4().hex}.part")
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=BATCH_BYTES
            ) as sink:
                offsets = _write_records(sink, first_row, rows, date)
            filesystem.move(temp_path, _open_location(path)[1])
            lengths = [end - start for start, end in zip(offsets, offsets[1:])]
            yield pa.record_batch(
                {
                    "path": [path] * len(lengths),
                    "offset": offsets[:-1],
                    "length": lengths,
                }
            )

    with Workspace(spark) as workspace:
        records = _build_records(
            workspace, pages, min_revisit_bytes
        ).sortWithinPartitions("page_id", "sha1", "url")
        chunks = _split_into_chunks(records, chunk_bytes)
        return materialize_result(
            chunks.withColumn("partition", spark_partition_id()).mapInArrow(
                write_partition, SPLIT_SCHEMA
            )
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` files in a folder, returning one split per file."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(
        "path", lit(0).cast("long").alias("offset"), "length"
    )


def read_chunks(splits: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read each record's payload into chunk rows of ``record_id``, ``chunk_number`` and ``data``.

    Each row includes the running length and base32 SHA-1 of the payload, so the ``is_last`` row describes the full
    payload. HTTP headers are excluded, and an empty payload yields one empty chunk. The job fails if a record is
    truncated or a response payload does not match its declared SHA-1.
    """
    schema = arrow_schema(CHUNK_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for chunk in read_split(**split, chunk_bytes=chunk_bytes):
                buffer.append(chunk)
                buffered_bytes += (
                    len(chunk["data"])
                    + len(chunk["record_id"] or "")
                    + len(chunk["digest_so_far"])
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    total_bytes = splits.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        splits.sparkSession.sparkContext.defaultParallelism,
        total_bytes // (4 * SPLIT_BYTES),
    )
    return splits.repartition(num_partitions).mapInArrow(read_partition, CHUNK_SCHEMA)


def read_split(path: str, offset: int, length: int, chunk_bytes: int) -> Iterator[dict]:
    """Stream chunk rows for the records in a byte range of a compressed or uncompressed file."""
    filesystem, file_path = _open_location(path)
    with filesystem.open_input_file(file_path) as file:
        stream = io.BufferedReader(file.get_stream(offset, length), BATCH_BYTES)
        if stream.peek().startswith(GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        while line := stream.readline(MAX_HEADER_LINE_BYTES):
            if line.startswith(b"WARC/"):
                yield from _read_record(stream, chunk_bytes)
            elif line.strip():
                raise ValueError(
                    f"{path} has {line[:40]!r} where a record should begin."
                )


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the ``payload_bytes`` and ``payload_digest`` computed while reading.

    A revisit inherits both from the response it references, along with that response's page id as ``refers_to_page``.
    All three are null if the response is missing from ``chunks``.
    """
    records = materialize_result(chunks.where("is_last").drop("data"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_cols = [
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
    ]
    header_cols = ["record_id", "record_type", "target_uri", "page_id"]

    revisits = records.where(is_revisit).select(*header_cols, "refers_to")
    originals = records.where(~is_revisit).select(*header_cols, *payload_cols)
    lookup = originals.withColumnsRenamed(
        {"record_id": "refers_to", "page_id": "refers_to_page"}
    )
    lookup = lookup.drop("record_type", "target_uri").dropDuplicates(["refers_to"])
    referenced = materialize_result(
        revisits.groupBy("refers_to").count().join(lookup, "refers_to")
    )
    resolved = join_groups(
        revisits,
        referenced,
        "refers_to",
        size="count",
        spread_by=["record_id"],
        how="left",
    )
    return originals.unionByName(resolved.drop("count"), allowMissingColumns=True)


def _build_records(
    workspace: Workspace, pages: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Build a response or revisit record for each page. Only digests are shuffled to find duplicate payloads."""
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumns({"sha1": sha1("payload"), "payload_bytes": F.length("payload")})
    by_digest = payloads.where(col("payload_bytes") >= min_revisit_bytes).groupBy(
        "sha1"
    )
    groups = by_digest.agg(
        F.max("page_id").alias("response_page"), F.count("*").alias("pages")
    )
    duplicate_groups = workspace.store(groups.where("pages > 1"))
    joined = join_groups(
        payloads,
        duplicate_groups,
        "sha1",
        size="pages",
        spread_by=["page_id"],
        how="left",
    )
    is_revisit = isnotnull("response_page") & ~col("page_id").eqNullSafe(
        col("response_page")
    )
    return joined.select(
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("response_page")).alias("refers_to"),
        "page_id",
        "url",
        "sha1",
        "payload_bytes",
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _record_id(page_id: str) -> Column:
    """Build a deterministic, name-based UUID, so that a revisit can derive its response's id without a join."""
    hex_digest = md5(concat_ws(":", page_id, "sha1"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each payload into chunks, which stay contiguous and in order within the record's partition."""
    last_index = greatest(
        ceil(F.length("payload") / chunk_bytes).cast("int") - 1, lit(0)
    )
    chunks = records.withColumn("last", last_index).withColumn(
        "chunk_number", explode(sequence(lit(0), "last"))
    )
    data = substring("payload", col("chunk_number") * chunk_bytes + 1, chunk_bytes)
    return chunks.withColumns(
        {"is_last": expr("chunk_number = last"), "data": data}
    ).drop("payload", "last")


def _open_location(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row, data in zip(
            batch.drop_columns("data").to_pylist(), as_bytes(batch["data"])
        ):
            yield {**row, "data": data}


def _write_records(
    sink: pa.NativeFile, first_chunk: dict, remaining_chunks: Iterator[dict], date: str
) -> list[int]:
    """Compress and write the chunks, returning record boundary offsets about ``SPLIT_BYTES`` apart."""
    offsets, chunk = [0], first_chunk
    while chunk:
        if chunk["chunk_number"] == 0:
            if sink.tell() - offsets[-1] >= SPLIT_BYTES:
                offsets.append(sink.tell())
            compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_FORMAT)
            sink.write(compressor.compress(_record_head(chunk, date)))
        sink.write(compressor.compress(chunk["data"]))
        if chunk["is_last"]:
            sink.write(compressor.compress(RECORD_END) + compressor.flush())
        chunk = next(remaining_chunks, None)
    return [*offsets, sink.tell()]


def _record_head(record: dict, date: str) -> bytes:
    http_headers = HTTP_HEAD % record["payload_bytes"]
    refers_to = record["refers_to"]
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or "about:blank", safe=URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(record['sha1']))}",
        "WARC-Refers-To": refers_to,
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers)
        + (0 if refers_to else record["payload_bytes"]),
    }
    warc_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_headers}\r\n{http_headers}".encode()


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _read_record(stream: io.BufferedIOBase, chunk_bytes: int) -> Iterator[dict]:
    fields = {}
    while line := stream.readline(MAX_HEADER_LINE_BYTES).strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "refers_to": fields.get("warc-refers-to"),
    }
    if "content-length" not in fields:
        raise ValueError(f"Record {record['record_id']} is cut off.")
    size = int(fields["content-length"])
    in_http_headers = fields.get("content-type", "").startswith("application/http")
    while in_http_headers:
        line = stream.readline(min(size, MAX_HEADER_LINE_BYTES))
        size = size - len(line)
        in_http_headers = bool(line.strip())

    hasher, bytes_read = hashlib.sha1(), 0
    for i in count():
        data = stream.read(read_size := min(chunk_bytes, size - bytes_read))
        if len(data) < read_size:
            raise ValueError(f"Record {record['record_id']} is cut off.")
        hasher.update(data)
        bytes_read = bytes_read + read_size
        digest = _base32(hasher.digest())
        meta = {
            "chunk_number": i,
            "is_last": bytes_read == size,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest,
        }
        yield {**record, **meta, "data": data}
        if bytes_read == size:
            break
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    can_verify = (
        algorithm == "SHA1"
        and len(declared_digest) == len(digest)
        and "warc-truncated" not in fields
    )
    if record["record_type"] == "response" and can_verify and declared_digest != digest:
        raise ValueError(
            f"The payload of record {record['record_id']} does not have its declared digest."
        )
