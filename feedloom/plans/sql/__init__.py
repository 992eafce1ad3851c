"""Reference SQL of queries whose result can be stated in plain SQL.

Each file computes, over the landed tables registered as views under their
own names, the rows its query must return; the tests compare the two.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def sql_text(name: str) -> str:
    """The reference SQL stored as ``<name>.sql`` beside this module."""
    with open(os.path.join(HERE, f"{name}.sql")) as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))
