"""Write pages to WARC archives and read them back, using a DataFrame of payload chunks in both directions.

Each row is one chunk of one record, so payloads of any size stream through Python with bounded memory: the writer
compresses them into one gzip member per record, and the reader keeps a running length and SHA-1 across chunks.
Tasks access the files through PyArrow, so the directory must be on a file system shared by all executors.

Null HTML is written as an empty payload. A null URL or page id omits that header field. Duplicate rows produce
duplicate records. Empty input writes no archives, and a directory without archives returns no rows. A corrupt archive
fails the job.
"""

import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemlake.llm.texts import text_slices
from itemlake.llm.warc_format import (
    RECORD_END,
    base32,
    read_records,
    format_record_header,
)
from itemlake.operators.skew import aggregate_for_join
from itemlake.scratch import materialize
from itemlake.sources.files import SharedPath

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**30
BATCH_BYTES = 2**23
# Estimated per-row overhead in a batch, excluding the row's data.
ROW_BYTES = 2**10
GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS

HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"

CHUNK_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, data binary, bytes_so_far long, digest_so_far string, "
    "record_type string, page_id string, url string, date string, stated_digest string, refers_to_record string"
)


def page_chunks(
    pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build one record per page and split its payload, the UTF-8 encoded ``html``, into consecutive chunk rows.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` becomes the
    response record, and its duplicates become revisit records with one empty chunk. Duplicates are detected by SHA-256
    because SHA-1 collisions can be forged.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    records = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    ).withColumns(
        {
            "content": F.unhex(F.sha2("payload", 256)),
            "payload_bytes": F.length("payload"),
        }
    )
    originals = (
        records.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1 AND original IS NOT NULL")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    last_chunk_no = F.expr(f"greatest(length(payload) - 1, 0) DIV {chunk_bytes}").cast(
        "int"
    )
    return (
        records.join(materialize(originals), "content", "left")
        .select(
            _record_id("page_id").alias("record_id"),
            "page_id",
            "url",
            "payload_bytes",
            F.sha1("payload").alias("payload_sha1"),
            F.when(is_revisit, _record_id("original")).alias("refers_to_record"),
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        )
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no)))
        .withColumn("is_last", F.col("chunk_no") == last_chunk_no)
        .withColumn(
            "data",
            F.substring(
                "payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)
            ),
        )
        .drop("payload")
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write the output of :func:`page_chunks` to a new directory as ``.warc.gz`` files and return the file count.

    Each archive is written to a temporary file and renamed once complete. A retried task overwrites its own archives.
    """
    output_path = SharedPath(chunks.sparkSession, output_dir)
    if output_path.exists():
        raise FileExistsError(output_dir)
    output_path.make_folder()
    uri = output_path.uri()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for part in text_slices(batch["data"])
            for row in batch[part].to_pylist()
        )
        for archive_no, first_row in enumerate(rows):
            filename = (
                f"part-{TaskContext.get().partitionId():05d}-{archive_no:03d}.warc.gz"
            )
            temp_path = f"{path}/.{filename}.{uuid4().hex}.open"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as archive:
                _fill_archive(archive, chain([first_row], rows), date, archive_bytes)
            fs.move(temp_path, f"{path}/{filename}")
            yield pa.record_batch({"archive": [filename]})

    return chunks.mapInArrow(write_partition, "archive string").count()


def read_chunks(
    spark: SparkSession,
    path: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_data: bool = True,
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a directory into one row per ``record_id`` and ``chunk_no``.

    ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are cumulative up to the end of the chunk, so the ``is_last``
    row covers the whole payload. If ``with_data`` is false, payloads are still read and hashed but ``data`` is null.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["path"].to_pylist())
        for rows in _batched(
            row
            for uri in uris
            for row in _read_archive_rows(uri, chunk_bytes, with_data)
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), arrow_schema)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    chunks = archives.select(F.col("_metadata.file_path").alias("path")).mapInArrow(
        read_partition, schema
    )
    return chunks.withColumn("page_id", F.col("page_id").try_cast("long"))


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record from :func:`read_chunks`, with the computed ``payload_bytes`` and ``payload_digest``.

    A revisit takes both values from the response it references, and ``refers_to`` is that response's page id; all three
    are null if the response is missing. ``intact`` indicates whether the digest matches the one in the record header.
    """
    records = materialize(chunks.where("is_last").drop("data", "is_last"))
    payload_metadata = F.struct("bytes_so_far", "digest_so_far", "page_id")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = aggregate_for_join(
        records.where(~is_revisit),
        ["record_id"],
        F.max(payload_metadata).alias("payload"),
    )
    revisits = records.where(is_revisit).join(
        responses.withColumnRenamed("record_id", "refers_to_record"),
        "refers_to_record",
        "left",
    )
    return (
        records.where(~is_revisit)
        .withColumn("payload", payload_metadata)
        .unionByName(revisits)
        .select(
            *("record_id", "record_type", "page_id", "url", "date"),
            F.col("payload.bytes_so_far").alias("payload_bytes"),
            F.col("payload.digest_so_far").alias("payload_digest"),
            F.when(is_revisit, F.col("payload.page_id")).alias("refers_to"),
            (
                F.col("stated_digest")
                == F.concat(F.lit("sha1:"), "payload.digest_so_far")
            ).alias("intact"),
        )
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from page id and content hash, so a revisit can derive its response's id directly."""
    digest = F.md5(F.concat_ws("/", page_id_col, F.hex("content")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _fill_archive(
    archive: pa.NativeFile, rows: Iterable[dict], date: str, archive_bytes: int
) -> None:
    """Write whole records until the archive reaches ``archive_bytes`` or ``rows`` is exhausted."""
    compressor, next_chunk_no = None, 0
    for row in rows:
        if row["chunk_no"] != next_chunk_no:
            raise ValueError(
                f"the chunks of record {row['record_id']} are not consecutive"
            )
        if not next_chunk_no:
            compressor = zlib.compressobj(
                zlib.Z_BEST_SPEED, zlib.DEFLATED, GZIP_WINDOW_BITS
            )
            archive.write(compressor.compress(_build_headers(row, date)))
        archive.write(compressor.compress(row["data"]))
        next_chunk_no = 0 if row["is_last"] else next_chunk_no + 1
        if row["is_last"]:
            archive.write(compressor.compress(RECORD_END) + compressor.flush())
            if archive.tell() >= archive_bytes:
                return


def _build_headers(row: dict, date: str) -> bytes:
    """Build the WARC record header and HTTP response header that precede the payload."""
    http_header = HTTP_HEADER % row["payload_bytes"]
    is_revisit = row["refers_to_record"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] and quote(row["url"], URL_PUNCTUATION),
        "WARC-Payload-Digest": "sha1:" + base32(bytes.fromhex(row["payload_sha1"])),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": row["refers_to_record"],
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else row["payload_bytes"]),
    }
    return format_record_header(fields) + http_header


def _read_archive_rows(uri: str, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    header_names = (
        "warc-type",
        "page-id",
        "warc-target-uri",
        "warc-date",
        "warc-payload-digest",
        "warc-refers-to",
    )
    fs, path = FileSystem.from_uri(quote(uri, URL_PUNCTUATION))
    with io.BufferedReader(fs.open_input_stream(path), 2**20) as stream:
        try:
            for fields, chunk in read_records(stream, chunk_bytes):
                chunk = chunk if with_data else chunk._replace(data=None)
                yield fields.get("warc-record-id"), *chunk, *map(
                    fields.get, header_names
                )
        except (OSError, ValueError) as error:
            raise ValueError(f"cannot read {uri}: {error}") from error


def _batched(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += ROW_BYTES + len(row[3] or b"")
        if n_bytes >= BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
