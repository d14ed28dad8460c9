"""Files on shared storage, opened inside Spark tasks."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.fs as fs


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path there; Hadoop's names for object stores are understood."""
    path = re.sub("^s3[an]://", "s3://", re.sub("^dbfs:/+", "/dbfs/", path))
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def tasks_can_open(path: str) -> bool:
    """Whether :func:`filesystem` reaches the file at ``path``: Spark's own readers know more kinds of storage."""
    try:
        files, name = filesystem(path)
        return files.get_file_info(name).type == fs.FileType.File
    except (pa.ArrowException, OSError):
        return False
