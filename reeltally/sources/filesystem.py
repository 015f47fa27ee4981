"""Path, listing and marker file utilities for any Hadoop-compatible file system."""

from collections.abc import Callable

from pyspark.sql import SparkSession

# Matches Spark writer output: markers, staging folders, data files and partition folders.
_SPARK_OUTPUT_GLOB = "{_*,.spark-staging-*,part-*,*=*}"


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to `folder`, which may be a path or a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, as Spark's readers resolve it."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder is missing or empty."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    return not (
        filesystem.exists(hadoop_path)
        and filesystem.listStatusIterator(hadoop_path).hasNext()
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` unless `folder` is missing, empty or the output of a Spark write.

    Guards against mistyped paths, since Spark's overwrite mode clears any folder it is given.
    """
    if is_empty(spark, folder) or exists(spark, join_path(folder, "_SUCCESS")):
        return
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    _, output_glob = _resolve_hadoop_path(spark, join_path(folder, _SPARK_OUTPUT_GLOB))
    if len(filesystem.globStatus(output_glob) or []) < len(
        filesystem.listStatus(hadoop_path)
    ):
        raise FileExistsError(
            f"Won't replace {folder}: it holds files that no job wrote"
        )


def list_committed_versions(
    spark: SparkSession, root: str, key: str, marker: str
) -> list[int]:
    """Return the versions whose ``root/<key>=<version>`` folder has a `marker` file, ascending."""
    filesystem, pattern = _resolve_hadoop_path(
        spark, join_path(root, f"{key}=*", marker)
    )
    markers = filesystem.globStatus(pattern) or []
    names = (status.getPath().getParent().getName() for status in markers)
    return sorted(int(name.removeprefix(f"{key}=")) for name in names)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = filesystem.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not filesystem.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, source)
    if not filesystem.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def read_marker(spark: SparkSession, path: str) -> str:
    """Read the contents of a file written by `write_marker`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit. Return a callback to delete it early."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        filesystem.cancelDeleteOnExit(hadoop_path)
        filesystem.delete(hadoop_path, True)

    return cleanup


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
