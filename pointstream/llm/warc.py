"""Write WARC files, and index the records of plain or gzipped files, tolerating corruption.

Tasks stream files through Arrow file systems, so no file has to fit in memory. A record spans from
one record header to the next, so every byte belongs to exactly one record and a large gzipped file
can be split across tasks. Uncompressed files are not splittable, because a page body may contain
text that looks like a header. They are read sequentially, trusting each Content-Length that points
to a record terminator.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, substr

from pointstream.arguments import require_at_least
from pointstream.filesystem import FileSystemClient
from pointstream.plans.checkpoints import materialize
from pointstream.plans.joins import shuffle_partitions
from pointstream.plans.small_frames import create_small_df

FILE_BYTES = 1 << 30
SPLIT_BYTES = 64 << 20
RECORD_SCHEMA = "file string, offset bigint, length bigint, digest binary, record_id string, uri string"

_BLOCK_BYTES = 1 << 20
_RECORDS_PER_BATCH = 10_000
# Headers are read in chunks of this size until the terminator is found.
_HEADER_BYTES = 8 << 10
_GZIP_MAGIC = b"\x1f\x8b\x08"
_END_OF_BLOCK = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_ID = re.compile(rb"(?i)\r\nWARC-Record-ID: *([^\r]*)\r")
_TARGET_URI = re.compile(rb"(?i)\r\nWARC-Target-URI: *([^\r]*)\r")
_CONTENT_LENGTH = re.compile(rb"(?i)\r\nContent-Length: *([0-9]{1,18})\r")
_SCHEME_AND_HOST = re.compile(r"^[^/]*:(//[^/]*)?")


def write_warc(
    pages: DataFrame,
    folder: str,
    date: datetime,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write ``page_id, url, html`` rows to a new directory; return ``file, n_records, n_bytes``.

    Each row, including duplicates, becomes one resource record, stored as a separate gzip member if
    ``compress`` is set. Nulls are written as empty values, and control characters in URLs are
    percent-encoded. Each task writes its own files and renames them into place once complete.
    """
    require_at_least(1, file_bytes=file_bytes)
    fs_client = FileSystemClient(pages.sparkSession, folder)
    if fs_client.exists(""):
        raise FileExistsError(f"{folder} exists already")
    fs_client.make_folder("")
    timestamp = f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_files,
        root=fs_client.uri(),
        date=timestamp,
        compress=compress,
        file_bytes=file_bytes,
    )
    rows = pages.selectExpr(
        "string(page_id) AS page_id",
        "binary(coalesce(url, '')) AS url",
        "binary(coalesce(html, '')) AS html",
    )
    return materialize(
        rows.mapInArrow(
            write_partition, "file string, n_records bigint, n_bytes bigint"
        )
    )


def read_records(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return ``file, offset, length, digest, record_id, uri`` for each record under ``folder``.

    ``file`` is relative to ``folder``, and ``digest`` is the SHA-256 of the record's stored bytes.
    ``record_id`` and ``uri`` are null if they cannot be parsed from the header. An empty file
    yields one zero-length record. The result does not depend on ``split_bytes``.
    """
    require_at_least(1, split_bytes=split_bytes)
    root = FileSystemClient(spark, folder).uri()
    listing = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    # Use inputFiles() because Spark lists empty files but skips them when scanning.
    paths = [unquote(_SCHEME_AND_HOST.sub("", uri)) for uri in listing.inputFiles()]
    first_splits = [
        (path[len(_SCHEME_AND_HOST.sub("", root)) + 1 :], 0) for path in paths
    ]
    large_gzip_files = listing.filter(
        f"endswith(path, '.gz') AND length > {split_bytes}"
    )
    extra_splits = large_gzip_files.select(
        substr("path", lit(len(root) + 2)),
        explode(expr(f"sequence({split_bytes}L, length - 1, {split_bytes}L)")),
    )
    splits = create_small_df(spark, first_splits, "file string, start bigint").union(
        extra_splits
    )
    (n_bytes,) = listing.selectExpr("coalesce(sum(length), 0)").first()
    n_tasks = max(shuffle_partitions(splits), n_bytes // max(split_bytes, SPLIT_BYTES))
    scan_partition = partial(_scan_splits, root=root, split_bytes=split_bytes)
    return splits.repartition(n_tasks, "file", "start").mapInArrow(
        scan_partition, RECORD_SCHEMA
    )


def get_file_system(root: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at the Hadoop URI ``root``."""
    scheme, _, path = root.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem(path, fs.LocalFileSystem())
    file_system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))
    return fs.SubTreeFileSystem(path, file_system)


def write_atomically(
    file_system: fs.FileSystem, name: str, blocks: Iterable[bytes]
) -> tuple[int, int]:
    """Write to a temporary file, rename it to ``name``, and return the block and byte counts."""
    temp_name = f".{uuid.uuid4().hex}.draft"
    n_blocks = 0
    n_bytes = 0
    with file_system.open_output_stream(temp_name, compression=None) as stream:
        for block in blocks:
            n_blocks, n_bytes = n_blocks + 1, n_bytes + stream.write(block)
    file_system.move(temp_name, name)
    return n_blocks, n_bytes


def _write_files(
    batches: Iterator[pa.RecordBatch],
    root: str,
    date: str,
    compress: bool,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    records = (
        _serialize_record(*(value.as_py() for value in row), date) for row in rows
    )
    if compress:
        records = (
            gzip.compress(record, compresslevel=3, mtime=0) for record in records
        )

    def iter_file_records(first_record: bytes) -> Iterator[bytes]:
        size = 0
        for record in chain([first_record], records):
            yield record
            size += len(record)
            if size >= file_bytes:
                return

    file_system = get_file_system(root)
    partition_id = TaskContext.get().partitionId()
    for file_index, first_record in zip(count(), records):
        name = f"pages-{partition_id:06d}-{file_index:04d}.warc{'.gz' * compress}"
        n_records, n_bytes = write_atomically(
            file_system, name, iter_file_records(first_record)
        )
        yield pa.record_batch(
            {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _serialize_record(page_id: str | None, url: bytes, html: bytes, date: str) -> bytes:
    digest = hashlib.sha256(html).hexdigest()
    uri = re.sub(rb"[\x00-\x20\x7F]", lambda match: b"%%%02X" % match[0][0], url)
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {digest} ".encode() + uri)
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <urn:uuid:{record_id}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(html)}\r\n"
        "WARC-Target-URI: "
    )
    return header.encode() + uri + _END_OF_BLOCK + html + _END_OF_BLOCK


def _scan_splits(
    batches: Iterator[pa.RecordBatch], root: str, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in RECORD_SCHEMA.split(",")]
    types = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.string()]
    for split in (row for batch in batches for row in batch.to_pylist()):
        with get_file_system(root).open_input_file(split["file"]) as stream:
            split_size = (
                split_bytes if split["file"].endswith(".gz") else stream.size() + 1
            )
            records = _iter_records(stream, split["start"], split["start"] + split_size)
            while rows := [
                (split["file"], *record)
                for record in islice(records, _RECORDS_PER_BATCH)
            ]:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(zip(names, types)))
                )


def _iter_records(stream: pa.NativeFile, start: int, end: int) -> Iterator[tuple]:
    """Yield the records that start in ``[start, end)``, reading past ``end`` to finish the last."""
    offset, length, digest, fields = None, 0, None, ()
    for segment_offset, segment, header in _iter_segments(stream, start):
        if header is not None and offset is not None:
            yield offset, length, digest.digest(), *fields
        if segment_offset >= end and (header is not None or offset is None):
            return
        if header is not None:
            offset = segment_offset
            length = 0
            digest = hashlib.sha256()
            matches = [pattern.search(header) for pattern in (_RECORD_ID, _TARGET_URI)]
            fields = [match and match[1].decode(errors="replace") for match in matches]
        if offset is not None:
            digest.update(segment)
            length += len(segment)
    if offset is not None:
        yield offset, length, digest.digest(), *fields


def _iter_segments(
    stream: pa.NativeFile, start: int
) -> Iterator[tuple[int, bytes, bytes | None]]:
    """Yield ``(offset, data, header)`` from ``start``. The header is None unless a record starts."""
    file_size = stream.size()
    prefix_len = len(_END_OF_BLOCK)
    declared_end = 0
    for block_offset in range(start, max(file_size, 1), _BLOCK_BYTES):
        # Treat the start of the file as if it followed a record terminator.
        lookbehind = min(block_offset, prefix_len)
        data = stream.read_at(
            lookbehind + _BLOCK_BYTES + _HEADER_BYTES, block_offset - lookbehind
        )
        data = _END_OF_BLOCK[lookbehind:] + data
        stop = min(prefix_len + _BLOCK_BYTES, len(data))
        headers = {prefix_len: b"" if block_offset == 0 else None}
        for pos, read_header in _find_record_markers(data, prefix_len, stop):
            record_start = block_offset - prefix_len + pos
            chunk_offsets = range(
                record_start + _HEADER_BYTES, file_size, _HEADER_BYTES
            )
            chunks = (stream.read_at(_HEADER_BYTES, offset) for offset in chunk_offsets)
            header = read_header(chain([data[pos : pos + _HEADER_BYTES]], chunks))
            if record_start >= declared_end and _VERSION.match(header):
                headers[pos] = header
                if read_header is _read_plain_header:
                    declared_end = _find_record_end(stream, record_start, header)
        boundaries = sorted(headers)
        for pos, next_pos in zip(boundaries, [*boundaries[1:], stop]):
            yield block_offset - prefix_len + pos, data[pos:next_pos], headers[pos]


def _find_record_markers(
    data: bytes, start: int, stop: int
) -> list[tuple[int, Callable]]:
    """Return sorted candidate record offsets in ``data[start:stop]``, each with a header reader."""
    gzip_markers = [
        (match.start(), _read_gzip_header) for match in re.finditer(_GZIP_MAGIC, data)
    ]
    plain_markers = [
        (match.end(), _read_plain_header)
        for match in re.finditer(rb"\r\n\r\n(?=WARC/)", data)
    ]
    return sorted(
        marker for marker in gzip_markers + plain_markers if start <= marker[0] < stop
    )


def _read_plain_header(steps: Iterable[bytes]) -> bytes:
    """Read up to the header terminator, stopping early if the data is not a WARC header."""
    header = bytearray()
    for chunk in steps:
        header += chunk
        if (end := header.find(_END_OF_BLOCK, -len(chunk) - len(_END_OF_BLOCK))) >= 0:
            return bytes(header[: end + len(_END_OF_BLOCK)])
        if not b"WARC/".startswith(header[:5]):
            break
    return bytes(header)


def _read_gzip_header(steps: Iterable[bytes]) -> bytes:
    """Decompress the header incrementally, so it is still readable if later data is corrupt."""

    def iter_decompressed() -> Iterator[bytes]:
        decompressor = zlib.decompressobj(wbits=31)
        with suppress(zlib.error):
            for chunk in steps:
                while not decompressor.eof and (
                    decompressed := decompressor.decompress(chunk, 128)
                ):
                    yield decompressed
                    chunk = decompressor.unconsumed_tail
                if decompressor.eof:
                    return

    return _read_plain_header(iter_decompressed())


def _find_record_end(stream: pa.NativeFile, record_start: int, header: bytes) -> int:
    """Return an uncompressed record's end offset, or its start if Content-Length is invalid."""
    length_match = _CONTENT_LENGTH.search(header)
    terminator_len = len(_END_OF_BLOCK)
    end = (
        record_start + len(header) + int(length_match[1]) + terminator_len
        if length_match
        else stream.size() + 1
    )
    is_valid = (
        end <= stream.size()
        and stream.read_at(terminator_len, end - terminator_len) == _END_OF_BLOCK
    )
    return end if is_valid else record_start
