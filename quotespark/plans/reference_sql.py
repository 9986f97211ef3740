"""Plain SQL statements of what some queries return, kept beside the queries.

Each ``<query>.sql`` file in this folder states a query's result over the
quote tables registered as views under their table names. The statements are
written for DuckDB and serve as independent checks of the Spark plans. A first
line ``-- over: a, b`` names other statements that this one reads like tables.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
OVER = "-- over: "


def sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    if not text.startswith(OVER):
        return text
    first, body = text.split("\n", 1)
    used = ",\n".join(f"{other} AS (\n{sql(other)}\n)" for other in first.removeprefix(OVER).split(", "))
    return f"WITH {used}\nSELECT * FROM (\n{body}\n)"


def all_sql() -> dict[str, str]:
    return {p.stem: sql(p.stem) for p in sorted(HERE.glob("*.sql"))}
