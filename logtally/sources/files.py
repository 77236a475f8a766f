"""Files of Spark's paths, opened by tasks through Arrow."""

from __future__ import annotations

from pyarrow import fs

#: Spark's names of file systems that Arrow calls otherwise.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(path: str) -> str:
    """The path as Arrow takes it."""
    scheme, mark, rest = path.partition("://")
    return f"{_SCHEMES.get(scheme, scheme)}{mark}{rest}"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path, and the path's place there."""
    return fs.FileSystem.from_uri(arrow_uri(path))
