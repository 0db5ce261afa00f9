"""DuckDB SQL that states the result of a query over the raw tables.

Each ``operators/<query>.sql`` file holds one query over views named after the
raw tables (products, customers, tickets, ticket_lines, shifts, weather) or
over other queries of this folder. A first line ``-- needs: a, b`` names the
queries it reads; :func:`oracle_sql` puts those in front as CTEs, so every
returned string runs on its own. The tests compare each Spark query with its
SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- needs:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    """Names of the queries that have SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def oracle_sql(name: str) -> str:
    """The self-contained SQL of query ``name``, dependencies included as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs((SQL_DIR / f"{n}.sql").read_text()):
            if dep not in order:
                visit(dep)
                if dep not in order:
                    order.append(dep)

    visit(name)
    body = _body((SQL_DIR / f"{name}.sql").read_text())
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body((SQL_DIR / f'{d}.sql').read_text())}\n)" for d in order)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """SQL of every query that has it, by query name."""
    return {n: oracle_sql(n) for n in available() if not n.startswith("_")}
