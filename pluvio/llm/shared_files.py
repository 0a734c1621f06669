"""Binary files that tasks write to, and read from, a folder all executors share."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    local = re.fullmatch(r"(?:file:/*)?(/.*|[^:]*)", uri)
    if local:
        return fs.LocalFileSystem(), "/" + local[1].lstrip("/") if uri.startswith("file:") else local[1]
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, name: str):
    """A new file in ``folder`` to write to; gives the stream and the file's address.

    Each attempt of a task writes a file of its own.  Only the addresses that
    successful tasks return are read later, so a lost attempt leaves no trace in
    the results.
    """
    system, path = _open_folder(folder)
    system.create_dir(path, recursive=True)
    unique = f"{uuid.uuid4().hex}-{name}"
    with system.open_output_stream(f"{path}/{unique}") as out:
        yield out, f"{folder}/{unique}"


def open_file(address: str):
    """A file to read by ranges."""
    system, path = _open_folder(address)
    return system.open_input_file(path)
