"""Binary files in the shared work folder, written and read by tasks."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from collections.abc import Iterator

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, NativeFile]]:
    """A new file in `folder` (a path or URI that every executor reaches), with its path.

    A repeated task writes another file. Only the rows that Spark keeps of a
    task name its file, so leftovers of lost tasks are never read.
    """
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with files.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield f"{folder}/{name}", out


def open_file(path: str) -> NativeFile:
    """The file at `path`, for reading at any place."""
    files, inner = FileSystem.from_uri(path)
    return files.open_input_file(inner)
