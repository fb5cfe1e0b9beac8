"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, which allows random access by offset. Tasks stream the files through Arrow's
file systems, so the folder may be ``file://``, ``hdfs://``, ``s3://`` or ``gs://``.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    sha1,
    struct,
    timestamp_seconds,
    try_to_timestamp,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from minespark.llm.batches import SLICE_BYTES, named, sanitise_text
from minespark.operators.skew import skew_join
from minespark.sources.filesystem import exists, resolve_hadoop_path
from minespark.sources.scratch import materialize

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_RECORDS = (
    "file string, offset bigint, length bigint, record_id string, record_type string, url string, date string, "
    "page_id bigint, refers_to_record string, payload_digest string, payload_bytes bigint, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new ``folder``, and return each ``file`` with its number of ``records``.

    Among rows with the same payload of at least ``min_revisit_bytes``, those with the largest id become response
    records and the rest become revisit records. Null ids sort lowest. A null html defaults to an empty string, a
    null url to ``about:blank``, and a null timestamp to the Unix epoch. Each file is renamed to its final path only
    once complete, so task failures and duplicate attempts are safe.
    """
    spark = pages.sparkSession
    payload = sanitise_text(html).cast("binary")
    if exists(spark, folder):
        raise FileExistsError(folder)
    fs, output_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(output_path)
    epoch_seconds = coalesce(unix_seconds(captured_at), lit(0))
    captures = pages.select(
        named(id).cast("bigint").alias("page_id"),
        coalesce(nullif(sanitise_text(url), lit("")), lit("about:blank")).alias("url"),
        timestamp_seconds(epoch_seconds).alias("date"),
        unhex(sha1(payload)).alias("digest"),
        payload.alias("payload"),
    )
    digest_stats = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url", "date")).alias("original"),
            F.count("*").alias("rows"),
        )
    )
    originals = materialize(digest_stats.where("rows > 1").drop("rows"), "originals")
    is_revisit = ~col("original.page_id").eqNullSafe(col("page_id"))
    records = skew_join(captures, originals, "digest", "left").withColumn(
        "original", when(is_revisit, col("original"))
    )
    write_partition = partial(_write_file, fs.makeQualified(output_path).toString())
    return materialize(
        records.mapInArrow(write_partition, "file string, records bigint"), "archives"
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``folder`` as one row per record. A truncated file raises an error.

    ``offset`` and ``length`` locate the record's gzip member. Digest and size are computed from the ``payload``.
    Revisit records have a digest but no payload; use ``resolve_revisits`` to look up their size and original page.
    """
    paths_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
        .select("path")
    )
    schema = StructType.fromDDL(_RECORDS)
    records = paths_df.mapInArrow(
        partial(_read_files, to_arrow_schema(schema), payloads), schema
    )
    records = records.withColumn("captured_at", try_to_timestamp("date")).drop("date")
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to fill in ``payload_bytes`` and ``refers_to``, the response's page id.

    Both stay null if the response is missing from ``records``. The input should be materialized.
    """
    responses = records.where("record_type = 'response'").groupBy(
        col("record_id").alias("_holder")
    )
    lookup_df = responses.agg(
        F.max("page_id").alias("_page"), F.max("payload_bytes").alias("_bytes")
    )
    joined = skew_join(
        records.withColumn("_holder", coalesce("refers_to_record", "record_id")),
        lookup_df,
        "_holder",
        "left",
    )
    refers_to = when(col("record_type") == "revisit", col("_page"))
    resolved = joined.withColumns(
        {"payload_bytes": coalesce("payload_bytes", "_bytes"), "refers_to": refers_to}
    )
    return resolved.drop("_holder", "_page", "_bytes")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, which is unescaped and uses ``s3a`` for S3."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


def _write_file(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():06d}{_SUFFIX}"
    temp_path = f"{path}/_draft-{uuid4().hex}"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for capture in batch.slice(start, 64).to_pylist():
                    stream.write(zlib.compress(_record(**capture), 3, _GZIP))
            count += batch.num_rows
    # Commit only the first task attempt to finish, so a later one cannot invalidate offsets that are already indexed.
    if count and not fs.get_file_info(f"{path}/{filename}").is_file:
        fs.move(temp_path, f"{path}/{filename}")
    else:
        fs.delete_file(temp_path)
    if count:
        yield pa.RecordBatch.from_pydict(
            {"file": [f"{folder}/{filename}"], "records": [count]}
        )


def _record(digest: bytes, payload: bytes, original: dict | None, **capture) -> bytes:
    record_id, url, date = _record_identity(digest, **capture)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
    }
    if original:
        names = "WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"
        fields |= {"WARC-Profile": _REVISIT_PROFILE} | dict(
            zip(names, _record_identity(digest, **original), strict=True)
        )
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _record_identity(
    digest: bytes, page_id: int | None, url: str, date
) -> tuple[str, str, str]:
    """Return the record id, target URI and date. The id is deterministic, so a revisit can reference its response."""
    target_uri = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match.group()), url)
    timestamp = "{:04d}-{:02d}-{:02d}T{:02d}:{:02d}:{:02d}Z".format(
        *date.utctimetuple()
    )
    id_hash = hashlib.sha1(
        f"{page_id} {target_uri} {timestamp} ".encode() + digest
    ).digest()
    return f"<urn:uuid:{UUID(bytes=id_hash[:16], version=5)}>", target_uri, timestamp


def _read_files(
    schema: pa.Schema, payloads: bool, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for uri in (uri for listing in listings for uri in listing["path"].to_pylist()):
        for offset, length, member in _read_gzip_members(uri):
            for record in _parse(member, uri):
                if not payloads:
                    record["payload"] = None
                rows.append(record | {"file": uri, "offset": offset, "length": length})
            batch_bytes += len(member)
            if batch_bytes >= 4 * SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_gzip_members(uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        offset, unused = 0, b""
        while chunk := unused or stream.read(_READ_BYTES):
            decompressor = zlib.decompressobj(_GZIP)
            parts, length = [decompressor.decompress(chunk)], len(chunk)
            while not decompressor.eof:
                if not (chunk := stream.read(_READ_BYTES)):
                    raise ValueError(f"{uri} ends inside the record at offset {offset}")
                parts.append(decompressor.decompress(chunk))
                length += len(chunk)
            unused = decompressor.unused_data
            yield offset, length - len(unused), b"".join(parts)
            offset += length - len(unused)


def _parse(member: bytes, uri: str) -> Iterator[dict]:
    stream = io.BytesIO(member)
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{uri} holds something other than WARC records")
        header_lines = (
            line.partition(b":")
            for line in iter(lambda: stream.readline().strip(), b"")
        )
        fields = {
            name.lower(): value.strip().decode(errors="replace")
            for name, _, value in header_lines
        }
        payload = stream.read(int(fields[b"content-length"]))
        if fields.get(b"content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        page_id = fields.get(b"warc-page-id", "")
        record = {
            "record_id": fields.get(b"warc-record-id"),
            "record_type": fields.get(b"warc-type"),
            "url": fields.get(b"warc-target-uri"),
            "date": fields.get(b"warc-date"),
            "page_id": int(page_id) if re.fullmatch(r"-?[0-9]+", page_id) else None,
            "refers_to_record": fields.get(b"warc-refers-to"),
        }
        if record["record_type"] == "revisit":
            yield record | {
                "payload_digest": fields.get(b"warc-payload-digest", "").removeprefix(
                    "sha1:"
                )
                or None
            }
        else:
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            yield record | {
                "payload_digest": digest,
                "payload_bytes": len(payload),
                "payload": payload,
            }
