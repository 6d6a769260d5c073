"""Direct file I/O from executor tasks, on any file system that Arrow supports.

Locations must be fully qualified, as returned by :func:`fieldseries.sources.files.qualified`.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a location."""
    scheme, host, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", location, re.DOTALL
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )


def is_folder(location: str) -> bool:
    """Return whether a folder exists at the location."""
    file_system, path = resolve(location)
    return file_system.get_file_info(path).type == fs.FileType.Directory


def list_entries(
    root: str, folders: Iterable[str]
) -> Iterator[tuple[str, int | None, int | None, bool]]:
    """Yield the direct children of ``folders``, including hidden ones. All paths are relative to ``root``.

    Each entry is a ``(path, size, mtime_ns, is_file)`` tuple.
    """
    file_system, root_path = resolve(root)
    for folder in folders:
        for entry in file_system.get_file_info(
            fs.FileSelector(posixpath.join(root_path, folder) if folder else root_path)
        ):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                yield posixpath.relpath(
                    entry.path, root_path
                ), entry.size, entry.mtime_ns, entry.is_file


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = resolve(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so that a failed task exposes no partial output."""
    file_system, path = resolve(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, path)
