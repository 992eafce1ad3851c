"""Binary files in the folder that all executors share, on any store that Arrow can reach."""

from __future__ import annotations

import re

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path on it."""
    local = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(local)
