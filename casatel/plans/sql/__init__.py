"""DuckDB reference SQL for queries whose result plain SQL can state.

Each file is named for the query it restates, with that query's default
parameters, over views named like the tables. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


# Queries whose rows are by definition those of another query's SQL.
SAME_ROWS_AS = {}


def all_sql() -> dict[str, str]:
    out = {n: load(n) for n in names()}
    out.update({n: out[other] for n, other in SAME_ROWS_AS.items()})
    return out
