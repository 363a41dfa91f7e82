"""Write and index WARC 1.1 archives, and read selected records by byte range.

Each record is a separate gzip member, which allows random access. The index stores the file, offset, length,
URL and digest of every record. It is built on write, or in a single scan for externally produced archives.
Reads take any subset of the index rows, sort them by position and coalesce neighbouring records into a
single request.

An archive folder contains `archives/*.warc.gz` and the Parquet table `index`. A file is renamed to its
content hash only once it is complete, and Spark commits the index. A retried task therefore leaves
neither a corrupt archive nor duplicate index entries. Tasks access the folder through `pyarrow.fs`,
which supports mounted folders, HDFS and the common object stores.
"""

import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebell.llm.batches import iter_text_slices
from latebell.llm.rows import arrow_schema, deduplicate_by_id, with_group_totals
from latebell.sources.folders import Folder
from latebell.workspace import checkpointed, prepare_lookup_table

INDEX_SCHEMA = (
    "page_id BIGINT, url STRING, payload_digest STRING, record_type STRING, refers_to BIGINT, "
    "file STRING, offset BIGINT, length BIGINT"
)
RECORD_SCHEMA = "page_id BIGINT, url STRING, payload_digest STRING, record_type STRING, refers_to BIGINT, payload BINARY"
MIN_REVISIT_BYTES = 100
DEFAULT_WARC_DATE = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID_TEMPLATE = "<urn:page:{}>"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_MAX_FILE_RECORDS = 100_000
_SEGMENT_BYTES = 16 << 20
_SCAN_BYTES = 32 << 10


def _encode_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters so that the URL is safe to use in a header."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _resolve_filesystem(folder_uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a folder URI, mapping Hadoop's S3 schemes to Arrow's."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder_uri))


def _serialize_record(page: dict, date: str) -> bytes:
    """Serialize a page as a gzipped WARC record. Revisits include the HTTP response header but omit the payload."""
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = http_header.encode() + _BLANK_LINE
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _RECORD_ID_TEMPLATE.format(page["refers_to"]),
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    compressor = zlib.compressobj(level=3, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
        )
        + compressor.flush()
    )


def _parse_record(record: bytes) -> dict:
    """Parse a WARC record from any writer. Header names are case-insensitive, and values may be folded across lines."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", 0))
    if not version.startswith("WARC/") or length > len(body) or body[length:].strip():
        raise ValueError(
            "each gzip member of an archive must hold exactly one WARC record"
        )

    def parse_page_id(field_name: str) -> int | None:
        match = re.fullmatch(
            _RECORD_ID_TEMPLATE.format(r"(-?\d+)"), fields.get(field_name, "")
        )
        return int(match[1]) if match else None

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    is_revisit = fields["warc-type"] == "revisit"
    return {
        "page_id": parse_page_id("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "payload_digest": (
            digest if digest or is_revisit else hashlib.sha256(payload).hexdigest()
        ),
        "record_type": fields["warc-type"],
        "refers_to": parse_page_id("warc-refers-to"),
        "payload": None if is_revisit else payload,
    }


def _write_file(
    pages: Iterator[dict], folder_uri: str, date: str, file_bytes: int
) -> list[dict]:
    """Write pages until the file reaches its size or record limit, and return their index rows."""
    fs, folder = _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    content_hash = hashlib.sha256()
    offset = 0
    entries = []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for page in itertools.islice(pages, _MAX_FILE_RECORDS):
            page |= {
                "url": _encode_uri(page["url"]),
                "payload_digest": hashlib.sha256(page["payload"]).hexdigest(),
            }
            gzip_member = _serialize_record(page, date)
            file.write(gzip_member)
            content_hash.update(gzip_member)
            entries.append(
                page | {"payload": None, "offset": offset, "length": len(gzip_member)}
            )
            offset += len(gzip_member)
            if offset >= file_bytes:
                break
    filename = f"{content_hash.hexdigest()[:32]}.warc.gz"
    fs.move(temp_path, f"{folder}/{filename}")
    return [entry | {"file": filename} for entry in entries]


def _find_revisits(payloads_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return `page_id, refers_to` for pages that duplicate the payload of a page with a smaller id."""
    digests_df = payloads_df.where(F.length("payload") >= min_bytes).selectExpr(
        "page_id", "unhex(sha2(payload, 256)) AS key"
    )
    aggregates = F.min("page_id").alias("refers_to"), F.count("*").alias("pages")
    duplicates_df = with_group_totals(
        checkpointed(digests_df), ["key"], *aggregates, having="pages > 1"
    )
    return duplicates_df.where("page_id > refers_to").select("page_id", "refers_to")


def write_archives(
    pages_df: DataFrame,
    path: str,
    date: str = DEFAULT_WARC_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write `page_id, url, html` rows to WARC archives in the new folder `path` and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest id is written as the response and
    the others as revisits. Null html becomes an empty payload, and a missing URL becomes `about:blank`. Rows
    with a null id are dropped, duplicate ids keep the row with the greatest html and URL, and empty input
    produces an empty index. Records are never split, regardless of size.
    """
    spark = pages_df.sparkSession
    if Folder(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    deduplicated_df = deduplicate_by_id(
        pages_df.select("page_id", "url", "html"), "page_id", "html", "url"
    )
    payloads_df = deduplicated_df.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    annotated_df = payloads_df.join(
        prepare_lookup_table(_find_revisits(payloads_df, min_revisit_bytes)),
        "page_id",
        "left",
    )
    records_df = annotated_df.withColumn(
        "record_type", F.expr("IF(refers_to IS NULL, 'response', 'revisit')")
    )
    folder_uri = Folder(spark, f"{path}/archives").create().uri
    schema = arrow_schema(INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for batch in iter_text_slices(batches, "payload")
            for page in batch.to_pylist()
        )
        for first_page in page_iter:
            entries = _write_file(
                itertools.chain([first_page], page_iter), folder_uri, date, file_bytes
            )
            yield pa.RecordBatch.from_pylist(entries, schema)

    records_df.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{path}/index")
    return read_index(spark, path)


def _scan_archive(fs: FileSystem, folder: str, filename: str) -> Iterator[dict]:
    """Yield the index rows of an archive file, holding only one record in memory at a time."""
    offset, buffer = 0, b""
    with fs.open_input_stream(
        f"{folder}/{filename}", compression=None, buffer_size=1 << 20
    ) as file:
        while buffer := buffer or file.read(_SCAN_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not (buffer := buffer or file.read(_SCAN_BYTES)):
                    raise EOFError(
                        f"{filename} ends inside the record at offset {offset}"
                    )
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data
            yield _parse_record(b"".join(chunks)) | {
                "payload": None,
                "file": filename,
                "offset": offset,
                "length": length,
            }
            offset += length


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Write and return the index for a folder that contains only `archives/*.warc.gz`, such as crawler output.

    Files are scanned in parallel, and all record types are indexed. Records from other writers have no `page_id`
    and keep their declared digest, including its algorithm prefix. A folder without archives produces an empty
    index. A corrupt file, or one compressed as a single gzip member, fails the job to prevent silent data loss.
    """
    archive_folder = Folder(spark, f"{path}/archives")
    folder_uri = archive_folder.uri
    schema = arrow_schema(INDEX_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = _resolve_filesystem(folder_uri)
        filenames = (
            filename for batch in batches for filename in batch["file"].to_pylist()
        )
        entry_iter = (
            entry
            for filename in filenames
            for entry in _scan_archive(fs, folder, filename)
        )
        while entries := list(itertools.islice(entry_iter, _MAX_FILE_RECORDS)):
            yield pa.RecordBatch.from_pylist(entries, schema)

    files_df = spark.read.load(
        archive_folder.path, "binaryFile", pathGlobFilter="*.warc.gz"
    )
    files_df.selectExpr("substring_index(path, '/', -1) AS file").mapInArrow(
        scan_partition, INDEX_SCHEMA
    ).write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of archive folder `path`, one row per record. Filter or join it to select rows for `read_records`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def coalesce_ranges(
    byte_ranges: Iterable[tuple[int, int]], max_gap: int, max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted `(start, end)` byte ranges into reads with at most `max_gap` bytes between consecutive ranges.

    Each read covers at most `max_bytes`, unless it consists of a single larger range.
    """
    group: list[tuple[int, int]] = []
    for start, end in byte_ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_bytes):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def read_records(
    index_df: DataFrame,
    path: str,
    max_gap: int = 64 << 10,
    max_read_bytes: int = 2 << 20,
) -> DataFrame:
    """Read the record for each row of `index_df`, parsing every field from the archive itself.

    Revisits have a null payload; use `read_payloads` to resolve it. Corrupt data fails the gzip checksum and the job.
    """
    folder_uri = Folder(index_df.sparkSession, f"{path}/archives").uri
    schema = arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = _resolve_filesystem(folder_uri)
        locations = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for filename, rows in itertools.groupby(locations, key=lambda row: row[0]):
            with fs.open_input_file(f"{folder}/{filename}") as file:
                for byte_ranges in coalesce_ranges(
                    (row[1:] for row in rows), max_gap, max_read_bytes
                ):
                    offset = byte_ranges[0][0]
                    data = file.read_at(byte_ranges[-1][1] - offset, offset)
                    records = (
                        zlib.decompress(
                            data[start - offset : end - offset], _GZIP_WBITS
                        )
                        for start, end in byte_ranges
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, records)), schema
                    )

    ranges_df = index_df.selectExpr("file", "offset", "offset + length AS end")
    partitioned_df = ranges_df.repartition(
        "file", F.expr(f"offset div {_SEGMENT_BYTES}")
    )
    return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def read_payloads(index_df: DataFrame, path: str) -> DataFrame:
    """Return `page_id, url, payload` for each row of `index_df`, including revisits whose response is not selected.

    Each distinct payload is fetched once. The payload is null if no record in the folder contains it.
    """
    requested_df = index_df.select("page_id", "url", "payload_digest")
    originals_df = read_index(index_df.sparkSession, path).where(
        "record_type != 'revisit'"
    )
    locations_df = originals_df.groupBy("payload_digest").agg(
        F.expr("min(struct(file, offset, length)) AS place")
    )
    matched_df = locations_df.join(
        requested_df.select("payload_digest").distinct(), "payload_digest"
    ).select("place.*")
    payloads_df = read_records(matched_df, path).select("payload_digest", "payload")
    # Force a sort-merge join: Spark estimates the payloads' size from their index rows and would broadcast them.
    return requested_df.join(payloads_df.hint("merge"), "payload_digest", "left").drop(
        "payload_digest"
    )
