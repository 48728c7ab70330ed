"""Reference SQL (DuckDB dialect) stating what jobs return.

Each ``reference_sql/<job>.sql`` file is one query over views named after the
raw tables.  Files in ``reference_sql/views`` define shared intermediate
results (current attempts, the current register, ...); a query names them as
if they were tables and ``load`` prefixes the ones it uses, dependencies
first.  The tests run these with DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).with_name("reference_sql")
_VIEWS = _DIR / "views"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


@cache
def _view(name: str) -> str:
    return _strip_comments((_VIEWS / f"{name}.sql").read_text())


def _uses(text: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", text) is not None


def _needed(text: str, seen: list[str]) -> list[str]:
    for view in sorted(p.stem for p in _VIEWS.glob("*.sql")):
        if view not in seen and _uses(text, view):
            _needed(_view(view), seen)
            if view not in seen:
                seen.append(view)
    return seen


def load(name: str) -> str:
    """The complete SQL text of job ``name``."""
    body = _strip_comments((_DIR / f"{name}.sql").read_text())
    views = _needed(body, [])
    if not views:
        return body
    ctes = ",\n".join(f"{v} AS (\n{_view(v)}\n)" for v in views)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


QUERIES: dict[str, str] = {n: load(n) for n in names()}
