"""Direct binary file I/O for Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem

_BUFFER_BYTES = 1 << 20


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so failed tasks never expose partial output."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(
    folder_uri: str, name: str, buffer_bytes: int = _BUFFER_BYTES
) -> io.BufferedReader:
    """Open a file for buffered random-access reads."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    return io.BufferedReader(
        file_system.open_input_file(f"{folder}/{name}"), buffer_bytes
    )


def list_files(folder_uri: str, suffix: str) -> list[str]:
    """Return the sorted file names ending in ``suffix``. Unlike Spark's listing, this includes empty files."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    entries = file_system.get_file_info(FileSelector(folder))
    return sorted(
        entry.base_name
        for entry in entries
        if entry.is_file and entry.base_name.endswith(suffix)
    )
