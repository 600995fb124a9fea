"""Reference SQL statements (DuckDB dialect) that state what some jobs return.

Each statement reads the delivered tables under their own names.  The
statements are kept in ``sql/`` beside the jobs; ``{name_base}`` markers stand for
shared definitions kept in ``sql/name_base.sql``.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql")) as fh:
        return fh.read()


def statement(name: str) -> str:
    """Complete SQL text of the reference statement ``name``."""
    text = _read(name)
    for base_name in ("market_base", "experiments_base", "vision_base", "learning_base"):
        marker = "{" + base_name + "}"
        if marker in text:
            base = "\n".join(l for l in _read(base_name).splitlines() if not l.startswith("--"))
            text = text.replace(marker, base)
    return text


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and not f.endswith("_base.sql"))
