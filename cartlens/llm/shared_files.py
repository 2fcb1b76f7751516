"""Files that tasks write straight into shared storage, and read again from any executor."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file in ``folder`` (a URI or local path) and give its URI and an output stream.

    Every attempt of a task writes files of its own names, so a repeated or speculative
    attempt never touches what another wrote; only names that a finished task returns count.
    """
    uri = f"{folder.rstrip('/')}/{uuid4().hex}{suffix}"
    store, path = _located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        yield uri, out


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access; local files are mapped into memory, not read."""
    store, path = _located(uri)
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" not in uri:
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))  # Spark has its own names for this store
