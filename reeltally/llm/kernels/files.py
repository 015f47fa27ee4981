"""Reading and writing binary files from inside tasks, on any store that PyArrow can reach."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all.

    It is drafted under a hidden name. A task that runs twice must write the same bytes, and then it
    doesn't matter which attempt finishes last.
    """
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(draft, path)


def open_file(uri: str) -> pa.NativeFile:
    """A file to read from its start or at any offset."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def batch_by_size(items: Iterable, size_of: Callable, full: int) -> Iterator[list]:
    """Lists of consecutive items, each closed as soon as their sizes add up to `full`."""
    load, size = [], 0
    for item in items:
        load.append(item)
        size += size_of(item)
        if size >= full:
            yield load
            load, size = [], 0
    if load:
        yield load


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Hadoop leaves its paths unescaped, and has its own schemes for S3."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
