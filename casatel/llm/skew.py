"""Joins in which no task gets all rows of a frequent key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_split(rows: DataFrame, table: DataFrame, keys: list[str], times: str, share: float = 1e-4) -> DataFrame:
    """`rows` joined with `table`, which has one row per key and in `times` how often the key occurs.

    Keys that make up more than `share` of all occurrences are joined where their rows are, without a shuffle. There are
    at most 1 / `share` of them, so their part of `table` can be broadcast at any size. The other keys are
    shuffled. Both inputs are read more than once: store what is dear to compute."""
    total = table.agg(F.coalesce(F.sum(times), F.lit(0))).first()[0]
    is_frequent = F.col(times) > max(total * share, 1)
    frequent = F.broadcast(table.where(is_frequent))
    rest = rows.join(frequent.select(*keys), keys, "left_anti")
    return rows.join(frequent, keys).unionByName(rest.join(table.where(~is_frequent), keys))
