"""Tests for writing WARC archives and locating corruption. Pages and corruption are synthetic."""

import gzip
import io
import random
from unittest.mock import Mock

from shelfline.llm import fixity
from shelfline.llm.fixity import audit_replica, write_merkle_trees
from shelfline.llm.warc import iter_extents, to_records, write_archives
from tests.frames import create_df, rows_of

PAGE_SCHEMA = "page_id long, url string, html string, record string"


def record(name, compressed=True):
    body = random.Random(name).randbytes(300) + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"
    header = (
        f"WARC/1.1\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    raw_record = header.encode() + body + b"\r\n\r\n"
    return gzip.compress(raw_record, 0, mtime=0) if compressed else raw_record


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def trees(spark, archive_dir, archives, **options):
    archive_dir.mkdir()
    for name, records in archives.items():
        (archive_dir / name).parent.mkdir(exist_ok=True)
        (archive_dir / name).write_bytes(b"".join(records))
    options |= {"range_bytes": 1000, "fanout": 4}
    return write_merkle_trees(
        spark, str(archive_dir), f"{archive_dir}-trees", **options
    )


def test_writes_valid_archives_for_edge_case_pages(spark, tmp_path):
    pages = [
        (1, "http://a.example/\r\n", "é\r\n\r\n"),
        (None, None, None),
        (3, "b", "x" * 2**24),
    ]
    pages += [(4, "c", "")] * 2
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(*page, "stale") for page in pages]
    ).coalesce(1)
    write_archives(
        to_records(pages_df, "2025-01-06T00:00:00Z"), str(tmp_path / "out"), 3
    )

    archives = [
        path.read_bytes() for path in sorted((tmp_path / "out").glob("*.warc.gz"))
    ]
    records = [
        (
            extent.url,
            gzip.decompress(data[extent.offset : extent.offset + extent.length]),
        )
        for data in archives
        for extent in iter_extents(io.BytesIO(data), len(data))
        if extent.record_id
    ]
    assert len(archives) == 2
    assert [url for url, _ in records] == [
        "http://a.example/",
        "about:blank",
        "b",
        "c",
        "c",
    ]
    for (_, raw_record), (*_, html) in zip(records, pages):
        body = (html or "").encode()
        assert raw_record.endswith(
            b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
        )


def test_audit_locates_every_corruption_type(spark, tmp_path):
    a, b, c, d = map(record, "abcd")
    raw_records = [record(name, compressed=False) for name in "pqr"]
    archive_pairs = {
        "same.warc.gz": ([a, b, a], [a, b, a]),
        "sub folder/bit.warc.gz": ([a, b, c], [a, flip_bit(b, 200), c]),
        "magic.warc.gz": ([a, b, c], [flip_bit(a, 0), b, c]),
        "plain.warc": (
            raw_records,
            [raw_records[0], flip_bit(raw_records[1], 100), raw_records[2]],
        ),
        "cut.warc.gz": ([a, b, c], [a, b[:50]]),
        "gap.warc.gz": ([a, b, c], [a, c]),
        "longer.warc.gz": ([a], [a, d]),
        "emptied.warc.gz": ([d], []),
    }
    trusted, replica = (
        {name: pair[side] for name, pair in archive_pairs.items()} for side in (0, 1)
    )
    findings_df = audit_replica(
        trees(spark, tmp_path / "trusted copy", trusted),
        trees(
            spark,
            tmp_path / "other copy",
            {**replica, "new.warc.gz": [c]},
            streamed_bytes=500,
        ),
    )
    assert sorted(
        rows_of(findings_df, "archive", "offset", "record_id", "problem")
    ) == [
        ("cut.warc.gz", len(a), "b", "altered"),
        ("cut.warc.gz", len(a + b), "c", "missing"),
        ("emptied.warc.gz", 0, "d", "missing"),
        ("gap.warc.gz", len(a), "b", "missing"),
        ("gap.warc.gz", len(a + b), "c", "moved"),
        ("longer.warc.gz", len(a), "d", "unexpected"),
        ("magic.warc.gz", 0, "a", "altered"),
        ("new.warc.gz", 0, "c", "unexpected"),
        ("plain.warc", len(raw_records[0]), "q", "altered"),
        ("sub folder/bit.warc.gz", len(a), "b", "altered"),
    ]


def test_audit_traverses_only_the_mismatched_subtree(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fixity, "measured", Mock(wraps=fixity.measured))
    records = [record(str(i)) for i in range(200)]
    corrupted = [*records[:77], flip_bit(records[77], 99), *records[78:]]
    trusted = trees(spark, tmp_path / "a", {"x.warc.gz": records, "y.warc.gz": records})
    replica = trees(
        spark, tmp_path / "b", {"x.warc.gz": records, "y.warc.gz": corrupted}
    )
    assert rows_of(audit_replica(trusted, replica), "archive", "record_id") == [
        ("y.warc.gz", "77")
    ]
    assert [call.args[0].count() for call in fixity.measured.call_args_list] == [
        1,
        1,
        1,
        1,
    ]


def test_handles_empty_input(spark, tmp_path):
    write_archives(
        to_records(create_df(spark, PAGE_SCHEMA, []), "2025-01-06T00:00:00Z"),
        str(tmp_path / "a"),
    )
    empty_trees = write_merkle_trees(
        spark, str(tmp_path / "a"), str(tmp_path / "trees")
    )
    assert audit_replica(empty_trees, empty_trees).count() == 0
