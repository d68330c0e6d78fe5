"""WARC 1.1 archives: write pages as compressed records and split archives into records."""

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.corpus import compute_arrow_columns
from shelfline.sources.folders import list_child_names, move

_HEADER_TEMPLATE = (
    "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\.txt")
_READ_BYTES = 2**14
_HEADER_BYTES = 2**16


def to_records(
    pages: DataFrame, captured_at: str, compression_level: int = 1
) -> DataFrame:
    """Add or replace ``record_id`` and ``record``, which wraps ``html`` in a gzipped WARC record.

    ``captured_at`` is a UTC timestamp such as ``2025-01-06T00:00:00Z``. The id is derived from
    ``page_id``, ``url`` and ``html``, so duplicate rows produce identical records. Null HTML is
    treated as empty, a null URL becomes ``about:blank``, and line breaks in a URL are removed.
    """

    def compress(records: pa.Array) -> tuple:
        return (
            [
                gzip.compress(record, compression_level, mtime=0)
                for record in records.to_pylist()
            ],
        )

    html = F.coalesce("html", F.lit(""))
    url = F.translate(F.coalesce("url", F.lit("about:blank")), "\r\n", "")
    page_hash = F.md5(F.concat_ws(" ", "page_id", url, F.xxhash64(html)))
    record_id = F.regexp_replace(
        page_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    header = F.format_string(
        _HEADER_TEMPLATE, record_id, F.lit(captured_at), url, F.octet_length(html)
    )
    record = F.concat(header, html, F.lit(_BLANK_LINE.decode())).cast("binary")
    id_columns = {"record_id": F.concat(F.lit("urn:uuid:"), record_id)}
    return pages.withColumns(
        id_columns | compute_arrow_columns(compress, "record binary", record)
    )


def write_archives(
    records: DataFrame, output_dir: str, records_per_file: int = 20_000
) -> None:
    """Write the gzip members in ``record`` to a new directory as ``<partition>-<number>.warc.gz``.

    Uses Spark's text writer, so any file system works and failed tasks leave no partial output.
    The writer requires a line separator, so it supplies the zero byte that ends any member under
    16 MiB. Larger members are padded with an empty member.
    """
    record, zero_byte = F.col("record"), F.lit(b"\0")
    padding = F.when(
        F.substring(record, -1, 1) != zero_byte, F.lit(gzip.compress(b"", mtime=0))
    )
    padded = records.select(
        F.concat(record, F.coalesce(padding, F.lit(b""))).alias("record")
    )
    lines = padded.select(F.substring(record, 1, F.length(record) - 1).cast("string"))
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    spark = records.sparkSession
    for match in filter(
        None, map(_PART_FILE_PATTERN.fullmatch, list_child_names(spark, output_dir))
    ):
        move(
            spark,
            f"{output_dir}/{match[0]}",
            f"{output_dir}/{match[1]}-{match[2]}.warc.gz",
        )


class Extent(NamedTuple):
    """A byte range holding either one record or unreadable data between records."""

    offset: int
    length: int
    digest: bytes
    record_id: str | None
    url: str | None


def iter_extents(
    stream: BinaryIO, size: int, compressed: bool = True
) -> Iterator[Extent]:
    """Split a plain or per-record compressed archive into extents that cover every byte.

    After corrupt data, reading resumes at the next valid record. Memory use is independent of
    record size.
    """
    magic, read_record = (
        (_GZIP_MAGIC, _read_gzip_member)
        if compressed
        else (_WARC_MAGIC, _read_plain_record)
    )
    offset = prev_end = 0
    while offset < size:
        if record := read_record(stream, offset):
            end, headers = record
            if prev_end < offset:
                yield _build_extent(stream, prev_end, offset, {})
            yield _build_extent(stream, offset, end, headers)
            offset = prev_end = end
        else:
            offset = _find_magic(stream, magic, offset + 1, size)
    if prev_end < size:
        yield _build_extent(stream, prev_end, size, {})


def _build_extent(
    stream: BinaryIO, start: int, end: int, headers: dict[str, str]
) -> Extent:
    stream.seek(start)
    digest = hashlib.sha256(b"\0")
    for offset in range(start, end, _READ_BYTES):
        digest.update(stream.read(min(_READ_BYTES, end - offset)))
    header_values = (
        headers.get(name) for name in ("warc-record-id", "warc-target-uri")
    )
    record_id, url = (value and value.strip("<>") for value in header_values)
    return Extent(start, end - start, digest.digest(), record_id, url)


def _find_magic(stream: BinaryIO, magic: bytes, offset: int, size: int) -> int:
    for start in range(offset, size, _READ_BYTES):
        stream.seek(start)
        if (index := stream.read(_READ_BYTES + len(magic)).find(magic)) >= 0:
            return start + index
    return size


def _read_plain_record(
    stream: BinaryIO, offset: int
) -> tuple[int, dict[str, str]] | None:
    """Return the end offset and headers of the record at ``offset``, or None if malformed."""
    stream.seek(offset)
    raw_headers = stream.read(_HEADER_BYTES).partition(_BLANK_LINE)[0]
    headers = _parse_headers(raw_headers) if raw_headers.startswith(_WARC_MAGIC) else {}
    if not re.fullmatch("[0-9]{1,15}", length := headers.get("content-length", "")):
        return None
    stream.seek(offset + len(raw_headers) + len(_BLANK_LINE) + int(length))
    return (
        (stream.tell(), headers)
        if stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _read_gzip_member(
    stream: BinaryIO, offset: int
) -> tuple[int, dict[str, str]] | None:
    """Return the end offset and WARC headers of the gzip member at ``offset``, or None if invalid."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    prefix = b""
    try:
        while not decompressor.eof and (chunk := stream.read(_READ_BYTES)):
            prefix += decompressor.decompress(chunk)[: _HEADER_BYTES - len(prefix)]
    except zlib.error:
        return None
    headers = _parse_headers(prefix.partition(_BLANK_LINE)[0])
    return (
        (stream.tell() - len(decompressor.unused_data), headers)
        if decompressor.eof
        else None
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip() for name, _, value in fields}
