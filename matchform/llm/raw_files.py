"""Reading and writing plain binary files from tasks, on any file system that PyArrow can open."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reads at any offset."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name, and give it its own once it is whole.

    A lost task thus leaves nothing visible, and of two attempts at the same file one stays.
    """
    file_system, path = _resolve_filesystem(location)
    folder, name = posixpath.split(path)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(draft, compression=None) as output:
        yield output
    if file_system.get_file_info(path).is_file:
        file_system.delete_file(draft)
    else:
        file_system.move(draft, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )
