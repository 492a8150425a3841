"""Expected-result SQL (DuckDB dialect) stating what the jobs return.

Each ``<name>.sql`` file is a query over the input tables, registered as
views under their table names. A file may start with ``-- uses: a b`` to
build on the shared common-table-expression fragments ``_a.sql`` and
``_b.sql``; ``load_sql`` assembles the final ``WITH`` query. A fragment that
says ``-- provides: x`` stands in for fragment ``x`` (the date-range
fragments do this, so one warehouse statement serves every date range). Tests run these
through DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _split_uses(text: str) -> tuple[list[str], list[str], str]:
    uses, provides, body = [], [], []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += line[len("-- uses:"):].split()
        elif line.startswith("-- provides:"):
            provides += line[len("-- provides:"):].split()
        else:
            body.append(line)
    return uses, provides, "\n".join(body).strip()


def _fragments(names: list[str], seen: list[str]) -> list[str]:
    out = []
    for n in names:
        if n in seen:
            continue
        uses, provides, body = _split_uses(_read("_" + n))
        out += _fragments(uses, seen)
        seen.extend([n, *provides])
        out.append(body.rstrip().rstrip(","))
    return out


def load_sql(name: str) -> str:
    """The complete query for ``name``."""
    uses, _, body = _split_uses(_read(name))
    frags = _fragments(uses, [])
    if not frags:
        return body
    head = "WITH " + ",\n".join(frags)
    if body[:4].upper() == "WITH":
        return head + ",\n" + body[4:].lstrip()
    return head + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
