"""File and directory utilities for any file system that the Spark session can read."""

import shutil
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from itertools import accumulate

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    file_system, hadoop_path = locate(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_child_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each directory entry, keyed by name."""
    file_system, hadoop_path = locate(spark, folder)
    return {
        status.getPath().getName(): status.getLen()
        for status in file_system.listStatus(hadoop_path)
    }


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    folder, _, name = path.rpartition("/")
    file_system, temp_path = locate(spark, f"{folder}/_{name}.draft")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    move(spark, temp_path.toString(), path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory so that its contents appear at ``target`` atomically."""
    file_system, source_path = locate(spark, source)
    _, target_path = locate(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def move_all(
    spark: SparkSession, folder: str, renames: Iterable[Sequence[str]]
) -> None:
    """Rename files within a directory, skipping those already renamed by an earlier attempt."""
    file_system, root = locate(spark, folder)
    for source, target in renames:
        source_path = root.suffix(f"/{source}")
        target_path = root.suffix(f"/{target}")
        if not file_system.exists(target_path):
            file_system.mkdirs(target_path.getParent())
            if not file_system.rename(source_path, target_path):
                raise OSError(f"could not move {source} to {target} in {folder}")


@contextmanager
def scratch_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a hidden temporary directory next to ``path`` and delete it on exit."""
    file_system, hadoop_path = locate(spark, path)
    parent = file_system.makeQualified(hadoop_path).getParent().toString()
    _, temp_dir = locate(
        spark, f"{parent.removesuffix('/')}/_scratch-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(temp_dir)
    try:
        yield temp_dir.toString()
    finally:
        file_system.delete(temp_dir, True)


def concat_files(spark: SparkSession, folder: str, names: Sequence[str]) -> str:
    """Concatenate temporary files into one file in the same directory and return its path.

    On a mounted file system, one task per file copies it to its offset. Other file systems use
    native concat, which consumes the source files and copies no data on HDFS. If that is
    unsupported, the bytes are streamed through the driver one buffer at a time.
    """
    file_system, root = locate(spark, folder)
    parts = [file_system.makeQualified(root.suffix(f"/{name}")) for name in names]
    output_path = parts[0].suffix(".joined")
    if output_path.toUri().getScheme() == "file":
        sizes = {
            part.toUri().getPath(): file_system.getFileStatus(part).getLen()
            for part in parts
        }
        _copy_in_parallel(spark, sizes, output_path.toUri().getPath())
    elif len(parts) == 1 or _try_native_concat(spark, file_system, parts):
        output_path = parts[0]
    else:
        with closing(file_system.create(output_path, False)) as target:
            for part in parts:
                with closing(file_system.open(part)) as source:
                    source.transferTo(target)
    return output_path.toString()


def _copy_in_parallel(spark: SparkSession, sizes: Mapping[str, int], path: str) -> None:
    """Copy parts into a new file in parallel. Fixed offsets make task retries idempotent."""
    *offsets, total_bytes = accumulate(sizes.values(), initial=0)
    with open(path, "xb") as output_file:
        output_file.truncate(total_bytes)

    def copy_part(part_and_offset: tuple[str, int]) -> None:
        part, offset = part_and_offset
        with open(part, "rb") as source, open(path, "r+b") as target:
            target.seek(offset)
            shutil.copyfileobj(source, target)

    spark.sparkContext.parallelize(list(zip(sizes, offsets)), len(sizes)).foreach(
        copy_part
    )


def _try_native_concat(spark: SparkSession, file_system, parts: Sequence) -> bool:
    """Append the remaining parts to the first with native concat. Return False if unsupported."""
    remaining_parts = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.hadoop.fs.Path, len(parts) - 1
    )
    for index, part in enumerate(parts[1:]):
        remaining_parts[index] = part
    try:
        file_system.concat(parts[0], remaining_parts)
    except UnsupportedOperationException:
        return False
    return True


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, with its scheme and a trailing slash."""
    file_system, hadoop_path = locate(spark, folder)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the target overlaps the source, since overwriting it would destroy input data."""
    source_path = qualify_path(spark, source)
    target_path = qualify_path(spark, target)
    if source_path.startswith(target_path) or target_path.startswith(source_path):
        raise ValueError(f"the target {target} overlaps the source {source}")
