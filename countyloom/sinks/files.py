"""Files that tasks write and read themselves, on any file system that pyarrow can reach."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import IO

from pyarrow.fs import FileSystem


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def whole_file(uri: str) -> Iterator[IO[bytes]]:
    """A file that appears under its name only when complete, whichever task attempt wins."""
    files, path = _resolve_uri(uri)
    folder = path.rpartition("/")[0]
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    files.create_dir(folder)
    try:
        with files.open_output_stream(draft, buffer_size=1 << 20) as stream:
            yield stream
        files.move(draft, path)
    except BaseException:
        with suppress(OSError):
            files.delete_file(draft)
        raise


def read_file(uri: str) -> bytes:
    """The content of the file at an absolute path or a URI."""
    files, path = _resolve_uri(uri)
    with files.open_input_file(path) as stream:
        return stream.read()
