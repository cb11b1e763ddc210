"""WARC files (ISO 28500): write pages as records, and locate and hash the records of existing files.

Tasks access the files through PyArrow's file systems, so an archive must be on storage shared by all executors.
"""

import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimgate.functions.columns import total
from claimgate.storage import Location

SPLIT_BYTES = 64 << 20
"""Large files are scanned in parallel, in splits of this size."""

CHUNK_BYTES = 4 << 20

_HEAD_BYTES = 4096
_ROWS_PER_BATCH = 10_000
_GZIP_WINDOW = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/1."
_PLAIN_START_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_START_PATTERN = re.compile(rb"\x1f\x8b\x08")
_ID_HEADER_PATTERNS = [
    re.compile(rb"\r\nWARC-%s:[ \t]*([^\r\n]*)\r" % name, re.I)
    for name in (b"Record-ID", b"Target-URI")
]

_RECORD = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)


def resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe="/:@")
    )


def write_archive(pages: DataFrame, folder: str, captured_at: datetime) -> int:
    """Write pages as gzipped resource records, one file per partition, and return the record count.

    Expects `page_id`, `url` and `html` columns. Null html becomes an empty block, a null url becomes `about:blank`,
    and duplicate rows are preserved. Each file is written atomically, and a retried task overwrites its own output.
    """
    location = Location(pages.sparkSession, folder)
    if location.holds_data():
        raise FileExistsError(folder)
    location.make_folder()
    folder_uri = location.qualified

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if len(batch))
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = resolve_file_system(folder_uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        record_count = 0
        with fs.open_output_stream(temp_path, buffer_size=CHUNK_BYTES) as stream:
            for batch in chain([first_batch], batches):
                stream.writelines(
                    zlib.compress(record.as_buffer(), 1, _GZIP_WINDOW)
                    for record in batch["record"]
                )
                record_count += len(batch)
        fs.move(
            temp_path, f"{root}/pages-{TaskContext.get().partitionId():05d}.warc.gz"
        )
        yield pa.record_batch({"records": [record_count]})

    partition_counts = pages.select(_record(captured_at).alias("record")).mapInArrow(
        write_partition, "records bigint"
    )
    return partition_counts.agg(total("records")).first()[0]


def _record(captured_at: datetime) -> Column:
    block = F.coalesce("html", F.lit("")).cast("binary")
    block_digest = F.sha2(block, 256)
    id_hash = F.md5(F.to_json(F.struct("page_id", "url", F.xxhash64(block))))
    # Whitespace and control characters are illegal in a URI, and a line break would terminate the header.
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
        ),
        "WARC-Target-URI": url,
        "WARC-Date": F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), block_digest),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length(block).cast("string"),
    }
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *(F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()),
    )
    return F.concat(
        header.cast("binary"), F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` and `length` of each non-empty `.warc` and `.warc.gz` file in a folder."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path", "length").where("length > 0")


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's `file`, `offset`, `length`, `sha256` (of its stored bytes), `record_id` and `url`.

    A record is detected by its leading bytes and extends to the next record, so corruption never hides subsequent
    records, and every byte of a file belongs to exactly one row. Bytes before the first record get a row with a
    null id. A record whose leading bytes are corrupt is treated as part of the previous record.
    """
    folder_uri = Location(spark, folder).qualified
    split_bytes = SPLIT_BYTES

    def scan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            fs, path = resolve_file_system(split["path"])
            relative_path = posixpath.relpath(path, resolve_file_system(folder_uri)[1])
            with fs.open_input_file(path) as file:
                records = _hash_records(
                    file,
                    path.endswith(".gz"),
                    split["start"],
                    split["start"] + split_bytes,
                )
                for rows in batched(records, _ROWS_PER_BATCH):
                    yield pa.record_batch(
                        [
                            [relative_path] * len(rows),
                            *map(list, zip(*rows, strict=True)),
                        ],
                        schema=_RECORD,
                    )

    start_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = list_files(spark, folder).select(
        "path", F.explode(start_offsets).alias("start")
    )
    return splits.repartition(max(1, splits.count())).mapInArrow(
        scan_splits, from_arrow_schema(_RECORD)
    )


def _hash_records(
    file: pa.NativeFile, is_gzip: bool, start: int, stop: int
) -> Iterator[tuple]:
    """Hash the records that begin in [start, stop). The last one is read to its end in chunks, even past `stop`."""
    offset = None
    identifiers = None
    digest = hashlib.sha256()
    end = start
    for position, content, head in _iter_fragments(file, is_gzip, start):
        if head is not None:
            if offset is not None:
                yield offset, position - offset, digest.hexdigest(), *identifiers
            offset = position if position < stop else None
            identifiers = _parse_record_identifiers(head)
            digest = hashlib.sha256()
        if offset is None and position >= stop:
            return
        digest.update(content)
        end = position + len(content)
    if offset is not None:
        yield offset, end - offset, digest.hexdigest(), *identifiers


def _iter_fragments(
    file: pa.NativeFile, is_gzip: bool, start: int
) -> Iterator[tuple[int, bytes, bytes | None]]:
    """Yield (offset, content, head) from `start`, split at record boundaries. `head` is None for a continuation."""
    for chunk_start in range(start, file.size(), CHUNK_BYTES):
        # Overlap reads on both sides so that a record start is detected even when it spans a chunk boundary.
        overlap = min(chunk_start, len(_BLANK_LINE))
        data = file.read_at(overlap + CHUNK_BYTES + _HEAD_BYTES, chunk_start - overlap)
        cursor = overlap
        end = min(len(data), overlap + CHUNK_BYTES)
        head = b"" if chunk_start == 0 else None
        for match in (
            _GZIP_START_PATTERN if is_gzip else _PLAIN_START_PATTERN
        ).finditer(data, overlap):
            match_start = match.start()
            if match_start < end and (
                next_head := _read_record_head(data, match_start, is_gzip)
            ):
                if match_start > cursor:
                    yield chunk_start - overlap + cursor, data[cursor:match_start], head
                cursor, head = match_start, next_head
        yield chunk_start - overlap + cursor, data[cursor:end], head


def _read_record_head(data: bytes, at: int, is_gzip: bool) -> bytes | None:
    """Return the leading bytes of the record starting at index `at`, or None if no record starts there."""
    raw_bytes = data[at : at + _HEAD_BYTES]
    if not is_gzip:
        return raw_bytes if at == 0 or data.endswith(_BLANK_LINE, 0, at) else None
    # Fall back to the version prefix alone, which identifies a record start even if the following bytes are corrupt.
    for size in (_HEAD_BYTES // 4, len(_VERSION)):
        try:
            head = zlib.decompressobj(_GZIP_WINDOW).decompress(raw_bytes, size)
        except zlib.error:
            continue
        return head if head.startswith(_VERSION) else None
    return None


def _parse_record_identifiers(head: bytes) -> list[str | None]:
    header = head.partition(b"\n\r\n")[0]
    return [
        match[1].decode(errors="replace") if (match := pattern.search(header)) else None
        for pattern in _ID_HEADER_PATTERNS
    ]
