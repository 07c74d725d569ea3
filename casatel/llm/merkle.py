"""Merkle manifest of a table: one digest for all rows, and a proof per row that it belongs to them.

Rows stand in order within their group. Aligned blocks of nodes keep each level of their tree
as one string of fixed-width hex digests: a parent is the hash of a substring, and a node's
siblings are the substrings beside it. The tops of the blocks are the nodes of the next,
much smaller round, until each group has one. The tops of the groups, in the
groups' order, make one more tree, whose top is the root."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casatel.llm.storage import stored

HEX = 64
STEPS = 8
PATH = "array<struct<left: string, right: string>>"


def encoded(value: str | Column) -> Column:
    """A value as `length in bytes:value`, or `-` if null, so that no two rows of values read alike."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf(*values: str | Column) -> Column:
    """The digest of a row's values."""
    return F.sha2(F.concat(*map(encoded, values)), 256)


def folded(node: str | Column, path: str | Column) -> Column:
    """The root that a leaf and its siblings on the way up lead to."""
    first = F.col(node) if isinstance(node, str) else node
    return F.aggregate(path, first, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def _nodes(level: Column, first: Column | int, count: Column | int) -> Column:
    """`count` digests of a level from node number `first` on."""
    return F.substring(level, F.lit(first) * HEX + 1, F.lit(count) * HEX)


def _parents(level: Column, width: int) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (HEX * width)).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(_nodes(level, run * width, width), 256)), "")


def _beside(levels: Column, at: Column, width: int) -> Column:
    """The siblings of node `at` of the lowest level and of its ancestors below the top one."""

    def siblings(level: Column, height: Column) -> Column:
        node = F.floor(at / F.pow(F.lit(width), height)).cast("int")
        place = node % width
        return F.struct(_nodes(level, node - place, place).alias("left"), _nodes(level, node + 1, width - 1 - place).alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), siblings)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with `at`, each row's place within its `key` from 0, and `total`, the key's rows.

    Rows are sorted into ranges, so a key with any number of rows is spread over many tasks."""
    ranges = rows.repartitionByRange("key", *order).sortWithinPartitions("key", *order)
    lines = stored(ranges.withColumn("line", F.monotonically_increasing_id()), "sorted-rows").withColumn("part", F.shiftright("line", 33))
    parts = lines.groupBy("key", "part").agg(F.count("*").alias("count"), F.min("line").alias("first"))
    whole = Window.partitionBy("key")
    before = F.sum("count").over(whole.orderBy("part")) - F.col("count")
    parts = parts.select("key", "part", F.sum("count").over(whole).alias("total"), (before - F.col("first")).alias("shift"))
    return lines.join(parts, ["key", "part"]).withColumn("at", F.col("line") + F.col("shift"))


def _blocks(nodes: DataFrame, width: int) -> DataFrame:
    """Blocks of width ** STEPS nodes: `key`, `at`, `total` (blocks of the group), `rows` in order, and the `levels` above them."""
    size = width**STEPS
    rows = nodes.groupBy("key", F.floor(F.col("at") / size).alias("block")).agg(
        F.any_value("total").alias("nodes"), F.array_sort(F.collect_list(F.struct("at", "node", "row"))).alias("rows")
    )
    lowest = F.array(F.array_join(F.col("rows.node"), ""))
    rise = lambda levels, _: F.when(
        # A group of one block ends at its single node; blocks of a larger one all rise alike.
        (F.col("nodes") > size) | (F.length(F.element_at(levels, -1)) > HEX),
        F.concat(levels, F.array(_parents(F.element_at(levels, -1), width))),
    ).otherwise(levels)
    levels = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), lowest, rise)
    return rows.select("key", F.col("block").alias("at"), F.ceil(F.col("nodes") / size).alias("total"), "rows", levels.alias("levels"))


def _climbed(nodes: DataFrame, width: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`key`, `row`, `path`, `subroot` and `root` of every node (`key`, `at`, `total`, `node`, `row`).

    `above` takes the top of each key (`key`, `node`) and returns its `key`, `path` and `root`."""
    top, rounds = F.element_at("levels", -1).alias("node"), [stored(_blocks(nodes, width), "tree-blocks")]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > 1:
        rounds.append(stored(_blocks(rounds[-1].select("key", "at", "total", top, F.lit(0).alias("row")), width), "tree-blocks"))
    tops = rounds[-1].select("key", top)
    upper = above(tops).join(tops, "key").select("key", F.lit(0).cast("long").alias("at"), "path", F.col("node").alias("subroot"), "root")
    for blocks in reversed(rounds):
        each = blocks.join(upper, ["key", "at"]).select("key", "levels", "path", "subroot", "root", F.explode("rows").alias("of"))
        beside = _beside(F.col("levels"), F.col("of.at") % width**STEPS, width)
        upper = each.select("key", F.col("of.at").alias("at"), F.col("of.row").alias("row"), F.concat(beside, "path").alias("path"), "subroot", "root")
    return upper


def _rooted(tops: DataFrame, width: int) -> DataFrame:
    """The tree over the tops of all keys, in the keys' order."""
    nodes = _numbered(tops.select(F.lit(0).alias("key"), F.col("key").alias("row"), "node"), "row")
    ends = lambda top: top.select("key", F.array().cast(PATH).alias("path"), F.col("node").alias("root"))
    return _climbed(nodes, width, ends).select(F.col("row").alias("key"), "path", "root")


def manifest(rows: DataFrame, group: str, order: str, leaf_col: str = "leaf", width: int = 2) -> DataFrame:
    """`rows` with `subroot` (its group's digest), `root` and `path`, the siblings from the row's leaf up to the root.

    `leaf_col` holds each row's digest, as `leaf` gives it. A parent hashes `width` consecutive nodes, the last one of a
    level perhaps fewer. Groups stand in order, a null one first, and so do their rows, ties by digest. Rows that repeat
    are separate leaves. Extra columns named like an added one are replaced. An empty table gives no rows."""
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    # A struct around the group makes a null one equal to itself.
    nodes = rows.select(F.struct(group).alias("key"), F.col(order).alias("order"), F.col(leaf_col).alias("node"), F.struct(*kept).alias("row"))
    found = _climbed(_numbered(nodes, "order", "node"), width, lambda tops: _rooted(tops, width))
    return found.select("row.*", "subroot", "root", "path")
