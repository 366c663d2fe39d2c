"""Binary files in shared storage, written and read inside tasks.

Paths are those Spark uses; any file system that Arrow knows will do.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def writer(folder: str, name: str, suffix: str):
    """``(file name, output stream)`` of a new file.

    The name is unique, so a repeated task leaves the first attempt's file
    alone; readers go by the index, which lists finished tasks only.
    """
    system, base = _open(folder)
    system.create_dir(base, recursive=True)
    file = f"{name}-{uuid.uuid4().hex[:12]}{suffix}"
    return file, system.open_output_stream(f"{base}/{file}", compression=None)


def reader(folder: str, file: str):
    """A seekable input file."""
    system, base = _open(folder)
    return system.open_input_file(f"{base}/{file}")
