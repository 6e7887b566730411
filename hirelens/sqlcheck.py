"""Plain SQL statements of what the queries return, for checking them with DuckDB.

Each query's SQL lives in a ``.sql`` file beside the module that implements it and
reads the raw input tables under their own names. Shared steps (checked versions,
valid postings, postings with member attributes) are prepended as common table
expressions, so every statement is self-contained.
"""

from __future__ import annotations

import pathlib

_ROOT = pathlib.Path(__file__).resolve().parent
_SHARED = [("checked_versions", "operators"), ("valid_postings", "operators"), ("posting_members", "plans")]


def _read(name: str) -> str | None:
    for path in _ROOT.rglob(f"{name}.sql"):
        return path.read_text()
    return None


def _body(name: str) -> str:
    text = _read(name)
    if text is None:
        raise KeyError(name)
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    """Names of all queries that have a SQL statement."""
    shared = {"checked_versions", "posting_members"}
    return sorted(p.stem for p in _ROOT.rglob("*.sql") if p.stem not in shared)


def statement(name: str) -> str:
    """The full DuckDB statement for ``name``, with the shared steps as CTEs."""
    names = [n for n, _ in _SHARED]
    before = names[: names.index(name)] if name in names else names
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in before]
    body = _body(name)
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body
