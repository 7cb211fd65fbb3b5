"""Reference SQL of the reports that SQL can state, one ``.sql`` file per report.

Each statement reads the input tables as views under their own names and states what the
report returns, independently of the DataFrame jobs; tests run it on DuckDB and compare.

A file may build on other reports: a first line ``-- with: name, name`` makes those reports
available under their names, as common table expressions placed before the statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_WITH = re.compile(r"^--\s*with:\s*(.*)$", re.MULTILINE)


def _texts() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


def _uses(text: str) -> list[str]:
    m = _WITH.search(text)
    return [] if m is None else [x.strip() for x in m.group(1).split(",") if x.strip()]


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _compose(name: str, texts: dict[str, str]) -> str:
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in path:
            raise ValueError(f"cyclic report SQL: {' -> '.join(path + (n,))}")
        for d in _uses(texts[n]):
            if d not in order:
                visit(d, path + (n,))
        if n not in order:
            order.append(n)

    visit(name, ())
    deps = order[:-1]
    main = _body(texts[name])
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{_body(texts[d])}\n)" for d in deps)
    if re.match(r"(?is)^with\s", main):
        return f"WITH {ctes},\n{main[4:].lstrip()}"
    return f"WITH {ctes}\n{main}"


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file beside this module."""
    texts = _texts()
    return {name: _compose(name, texts) for name in texts}


def statement(name: str) -> str:
    """The SQL of one report alone: the reports it builds on are read as tables of those names.

    This lets a caller run a report's statement over other inputs than the usual chain, for
    instance the same growth derivation over levels that came from a second source.
    """
    return _body(_texts()[name])
