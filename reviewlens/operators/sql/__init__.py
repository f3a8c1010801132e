"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file answers one query over the stored tables registered
as views under their own names (``review_rows``, ``review_exports``,
``export_lines``).  Queries over the cleaned table or the gap table read the
shared relations ``clean_reviews`` and ``review_gaps``, which ``reference_sql``
puts in front as common table expressions.  The tests run these statements in
DuckDB and compare them with the Spark results.
"""

from __future__ import annotations

from importlib import resources

# Relations every query may read, in dependency order.
_SHARED = ("clean_reviews_table", "review_gaps_table")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = []
    for entry in resources.files(__package__).iterdir():
        stem = entry.name[:-4] if entry.name.endswith(".sql") else None
        if stem and stem not in _SHARED:
            names.append(stem)
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``."""
    shared = ",\n".join(
        f"{rel.removesuffix('_table')} AS (\n{_text(rel)}\n)" for rel in _SHARED
    )
    lines = _text(name).splitlines()
    comments = [ln for ln in lines if ln.startswith("--")]
    body = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    head = "\n".join(comments + [f"WITH {shared}"])
    if body.upper().startswith("WITH "):
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"
