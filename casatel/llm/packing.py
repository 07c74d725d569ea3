"""Packing of token ids into training sequences with little padding.

Texts are cut into full windows, which are sequences of their own, and a rest. How
many rests there are of each length is all that a packing depends on, so the plan is
made on that histogram, which is never longer than a sequence. Each step takes the
longest rest and finds, by subset sums in a bit set, the lengths that fill the
window best; the same lengths are then taken as often as they last. Where no choice
fills the window, one more rest is cut to fit. Spark ranks the rests of each length
and joins them to the plan."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casatel.llm.storage import stored
from casatel.llm.tokens import Encoder


def best_fill(room: int, counts: dict[int, int]) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as near to `room` as it can be without passing it."""
    reach, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & (2 << room) - 1
            left -= take
            take *= 2
    at, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int, int]]:
    """Rows (length, from_rank, to_rank, cut_start, cut_length, sequence, offset), for rests numbered by rank within their length.

    The rest of rank r has its tokens from `cut_start` on in sequence `sequence` + r - `from_rank`, at `offset`."""
    pool: dict[int, list[list[int]]] = {n: [[n, 0, 0, c]] for n, c in counts.items() if c}  # by length: whole length, start, ranks from, to
    plan, sequence = [], 0

    def draw(length: int, times: int) -> tuple[int, int, int]:
        part = max(pool[length], key=lambda s: s[3] - s[2])
        whole, start, rank, _ = part
        part[2] += times
        if part[2] == part[3]:
            pool[length].remove(part)
            if not pool[length]:
                del pool[length]
        return whole, start, rank

    while pool:
        have = {n: sum(s[3] - s[2] for s in parts) for n, parts in pool.items()}
        longest = max(have)
        have[longest] -= 1
        take = best_fill(capacity - longest, {n: c for n, c in have.items() if c})
        take[longest] = take.get(longest, 0) + 1
        have[longest] += 1
        slack = capacity - sum(n * c for n, c in take.items())
        cut = max((n for n, c in have.items() if c > take.get(n, 0)), default=None) if slack else None
        need = take | ({cut: take.get(cut, 0) + 1} if cut else {})
        times = max(1, min(max(s[3] - s[2] for s in pool[n]) // c for n, c in need.items()))
        offset = 0
        for length, c in sorted(take.items(), reverse=True):
            for _ in range(c):
                whole, start, rank = draw(length, times)
                plan.append((whole, rank, rank + times, start, length, sequence, offset))
                offset += length
        if cut:
            whole, start, rank = draw(cut, times)
            plan.append((whole, rank, rank + times, start, slack, sequence, offset))
            pool.setdefault(cut - slack, []).append([whole, start + slack, rank, rank + times])
        sequence += times
    return plan


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: `id_col`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id`, `offset`.

    `ids` are little-endian unsigned 32-bit integers. Each text's ids end with `end_id`; a null or empty text has
    only that. Rows that repeat an id are packed as texts of their own. At most one sequence is not full."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(spec.value)
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                rows = [(i, at, ids[4 * at : 4 * (at + capacity)], len(ids) // 4) for i, ids in enumerate(x + end for x in encoder.encode(batch.column("text").to_pylist())) for at in range(0, len(ids) // 4, capacity)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([len(r[2]) // 4 for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.binary()), pa.array([r[3] for r in rows], pa.int64()),
                ], ["id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = stored(rows.mapInArrow(cut, f"id {kind}, start long, length long, ids binary, doc_tokens long"), "token-pieces")
    full = F.col("length") == capacity
    counts = {r["length"]: r["count"] for r in pieces.where(~full).groupBy("length").count().collect()}
    plan = plan_packing(counts, capacity)

    # Ranks within a length come from running numbers in parts of it, so no length is ever one task.
    parts = max(64, max(counts.values(), default=0) // 100_000)
    rests = pieces.where(~full).withColumn("part", F.pmod(F.xxhash64("id", "start", "doc_tokens"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rests.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "start", "ids")) - 1
    ranked = rests.withColumn("number", number).join(firsts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("number"))
    steps = docs.sparkSession.createDataFrame(plan or [(0,) * 7], "length long, from_rank long, to_rank long, cut_start long, cut_length long, sequence long, offset long")
    # The plan's size depends on the capacity alone.
    placed = ranked.join(F.broadcast(steps), "length").where((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))).select(
        "id", (F.col("start") + F.col("cut_start")).alias("start"), F.col("cut_length").alias("length"),
        F.expr("substring(ids, int(4 * cut_start + 1), int(4 * cut_length))").alias("ids"), "doc_tokens",
        (F.col("sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"), "offset",
    )
    packed = max((s[5] + s[2] - s[1] for s in plan), default=0)
    alone = pieces.where(full).select("*", (F.monotonically_increasing_id() + packed).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(alone).withColumnRenamed("id", id_col)
