"""Audit a replica of WARC archives against a trusted copy using Merkle trees.

Each archive has one tree whose leaves are the SHA-256 digests of its records. An internal node
hashes, in order, the offsets, lengths and digests of the children that start in its byte range.
The ranges are fixed, so local corruption leaves all other branches unchanged. An audit compares
the roots and descends only where digests differ. The trusted trees can be persisted and reused for
later audits.
"""

import hashlib
import io
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.corpus import arrow_schema, measured, stored
from shelfline.llm.warc import Extent, iter_extents
from shelfline.sources.folders import qualify_path

_ROOT_LEVEL = 4
_NODE = (
    "archive string, level int, node long, parent long, "
    "offset long, length long, digest binary, record_id string, url string"
)


def write_merkle_trees(
    spark: SparkSession,
    replica: str,
    target: str,
    range_bytes: int = 2**16,
    fanout: int = 32,
    streamed_bytes: int = 2**26,
) -> DataFrame:
    """Write a tree for each ``.warc`` and ``.warc.gz`` file under ``replica`` to a new folder.

    Level 0 holds the records and level 1 covers ranges of ``range_bytes``. Each higher level is
    ``fanout`` times wider, and the top has one root per archive. Each file is hashed by one task,
    without a shuffle. Spark reads small files whole; those over ``streamed_bytes`` are streamed via
    Arrow. Empty files have no tree. Only trees with equal range size and fanout are comparable.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.warc{,.gz}")
    files = reader.format("binaryFile").load(replica)
    metadata_columns = [F.col("_metadata.file_path").alias("uri"), "length"]
    small_files = files.filter(F.col("length") <= streamed_bytes).select(
        *metadata_columns, "content"
    )
    large_files = files.filter(F.col("length") > streamed_bytes).select(
        *metadata_columns, F.lit(None)
    )
    hash_files = partial(
        _hash_files,
        prefix=qualify_path(spark, replica),
        widths=[range_bytes * fanout**level for level in range(_ROOT_LEVEL - 1)]
        + [2**63],
        layout=arrow_schema(_NODE),
    )
    nodes = small_files.union(large_files).mapInArrow(hash_files, _NODE)
    nodes.write.parquet(target, partitionBy="level", compression="zstd")
    return read_merkle_trees(spark, target)


def read_merkle_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tree nodes written by :func:`write_merkle_trees`."""
    return spark.read.schema(_NODE).parquet(folder)


def audit_replica(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    """Return every difference between two sets of trees, or no rows if they are equal or both empty.

    Each row has the ``archive``, the ``offset`` and ``length`` of a byte range, the ``record_id``
    and ``url`` if that range is a record, and the ``problem``:

    * ``altered``: the replica has different bytes at this trusted record's offset;
    * ``moved``: the record is intact, but at a different offset in the archive;
    * ``missing``: the record is absent, for example because the archive was lost or truncated;
    * ``unexpected``: the replica's bytes at this offset match nothing in the trusted copy.

    Duplicate records within an archive are matched in offset order.
    """
    nodes = trusted.withColumn("trusted", F.lit(True)).unionByName(
        replica.withColumn("trusted", F.lit(False))
    )
    frontier = nodes.filter(F.col("level") == _ROOT_LEVEL)
    for level in reversed(range(_ROOT_LEVEL)):
        parents = (
            _find_mismatched_nodes(frontier)
            .select("archive", F.col("node").alias("parent"))
            .distinct()
        )
        children = nodes.filter(F.col("level") == level)
        frontier = children.join(
            measured(stored(parents, "branches")), parents.columns, "left_semi"
        )
    return _classify_mismatches(_find_mismatched_nodes(frontier))


def _hash_files(
    batches: Iterator[pa.RecordBatch], prefix: str, widths: list[int], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, size, content in zip(*batch.columns):
            archive = unquote(uri.as_py()).removeprefix(prefix)
            with io.BufferedReader(
                _open_archive(uri.as_py(), content), 2**18
            ) as stream:
                records = list(
                    iter_extents(stream, size.as_py(), archive.endswith(".gz"))
                )
            if rows := [
                (archive, *node) for node in _build_merkle_tree(records, widths)
            ]:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=layout)


def _open_archive(uri: str, content: pa.BinaryScalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    file_system, path = pyarrow.fs.FileSystem.from_uri(
        uri.replace("s3a://", "s3://", 1)
    )
    return file_system.open_input_file(path)


def _build_merkle_tree(records: list[Extent], widths: list[int]) -> Iterator[tuple]:
    """Yield each node's level, id, parent id and extent fields, from the leaves up to the root."""
    nodes = [(record.offset, record) for record in records]
    for level, width in enumerate(widths):
        parents = []
        for parent_id, group in groupby(nodes, lambda node: node[1].offset // width):
            node_ids, children = zip(*group)
            yield from (
                (level, node_id, parent_id, *child)
                for node_id, child in zip(node_ids, children)
            )
            parents.append((parent_id, _build_parent_extent(children)))
        nodes = parents
    yield from ((len(widths), node_id, None, *root) for node_id, root in nodes)


def _build_parent_extent(children: tuple[Extent, ...]) -> Extent:
    hasher = hashlib.sha256(b"\1")
    for offset, length, child_digest, *_ in children:
        hasher.update(
            offset.to_bytes(8, "big") + length.to_bytes(8, "big") + child_digest
        )
    length = sum(child.length for child in children)
    return Extent(children[0].offset, length, hasher.digest(), None, None)


def _find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes of one level that are missing or have a different digest on the other side."""
    side_count = F.count("*").over(Window.partitionBy("archive", "node", "digest"))
    return nodes.withColumn("sides", side_count).filter("sides = 1")


def _classify_mismatches(records: DataFrame) -> DataFrame:
    occurrence = F.row_number().over(
        Window.partitionBy("archive", "digest", "trusted").orderBy("offset")
    )
    is_moved = F.count("*").over(Window.partitionBy("archive", "digest", "copy")) > 1
    is_altered = F.count("*").over(Window.partitionBy("archive", "offset", "moved")) > 1
    problem = (
        F.when(F.col("moved"), "moved")
        .when(is_altered, "altered")
        .when(F.col("trusted"), "missing")
        .otherwise("unexpected")
    )
    return (
        records.repartition("archive")
        .withColumn("copy", occurrence)
        .withColumn("moved", is_moved)
        .withColumn("problem", problem)
        .filter("trusted OR problem = 'unexpected'")
        .select("archive", "offset", "length", "record_id", "url", "problem")
    )
