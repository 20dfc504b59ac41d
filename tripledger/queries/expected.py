"""Reference DuckDB SQL that defines the expected result of each query on a dataset.

``sql/<query>.sql`` is written for clarity rather than scale, and the tests compare each query
against it. A statement can reference the CTEs in ``sql/shared`` by name, and can use
``@name(argument)`` to expand the snippet ``sql/snippets/<name>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")
_SNIPPET_CALL = re.compile(r"@(\w+)\(([\w.]+)\)")


def names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def statement(query_name: str) -> str:
    """Return the fully expanded SQL statement for ``query_name``."""
    return with_shared_ctes(_read(query_name))


def with_shared_ctes(sql: str) -> str:
    """Expand the snippets in ``sql`` and prepend the shared CTEs it references."""
    sql = _expand_snippets(sql)
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_shared_ctes(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _expand_snippets(sql: str) -> str:
    def expand_match(match: re.Match[str]) -> str:
        return _expand_snippets(_read(f"snippets/{match[1]}").replace("$1", match[2]))

    return _SNIPPET_CALL.sub(expand_match, sql)


def _resolve_shared_ctes(sql: str) -> dict[str, str]:
    """Return the shared CTEs that ``sql`` transitively references, in dependency order."""
    ctes: dict[str, str] = {}
    for path in sorted(_SQL_FOLDER.glob("shared/*.sql")):
        if re.search(rf"\b{path.stem}\b", sql):
            body = _expand_snippets(_read(f"shared/{path.stem}"))
            ctes |= {**_resolve_shared_ctes(body), path.stem: body}
    return ctes
