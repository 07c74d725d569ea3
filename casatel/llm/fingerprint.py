"""Document fingerprints from content-defined chunks.

A gear hash runs over the text's UTF-8 bytes, and a chunk ends where its low bits
are zero. Below the usual chunk size more bits must be zero, above it fewer, which
keeps sizes close together. An edit moves only the boundaries near it, so texts that
share a passage share its chunks, wherever it stands. The fingerprint is the set of
chunk digests, each with the chunk's length as its weight."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casatel.llm.words import _BYTE, _STEP, _STEP_INVERSE, _powers, mix, slices, text_bytes

SMALLEST, USUAL, LARGEST = 16, 48, 255
_STRICT, _LOOSE = np.uint32(0x7F), np.uint32(0x0F)
_GEAR = (_BYTE >> np.uint64(32)).astype(np.uint32)


def _gear_hashes(raw: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of the 16 bytes up to it: the sum of gear[byte] << distance, folded to its high half."""
    found = _GEAR[raw]
    for distance in (1, 2, 4, 8):
        found[distance:] += found[:-distance] << np.uint32(distance)
    return found >> np.uint32(15)


def _cuts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where chunks start, the ends of texts included."""
    hashes = _gear_hashes(raw)
    loose = np.flatnonzero((hashes & _LOOSE) == 0) + 1
    strict = np.flatnonzero((hashes & _STRICT) == 0) + 1
    cuts, loose_at, strict_at = [], loose.tolist() + [len(raw) + LARGEST], strict.tolist() + [len(raw) + LARGEST]
    i = j = 0
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        at = start
        while at < end:
            cuts.append(at)
            while strict_at[j] < at + SMALLEST:
                j += 1
            if strict_at[j] < at + USUAL:
                at = strict_at[j]
                continue
            while loose_at[i] < at + USUAL:
                i += 1
            at = min(loose_at[i], at + LARGEST)
    return np.array(cuts, dtype=np.int64)


def chunk_sets(texts: pa.Array) -> list[bytes]:
    """Each text's fingerprint: sorted distinct chunks of 8 bytes, 7 of digest and 1 of length."""
    raw, bounds = text_bytes(texts)
    cuts = _cuts(raw, bounds)
    if not len(cuts):
        return [b""] * len(texts)
    owner = np.searchsorted(bounds, cuts, side="right") - 1
    ends = np.minimum(np.append(cuts[1:], len(raw)), bounds[owner + 1])
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    exact = mix(np.arange(1, 257, dtype=np.uint64))  # letter case counts here
    np.cumsum(exact[raw] * _powers(_STEP, len(raw)), out=sums[1:])
    digests = mix((sums[ends] - sums[cuts]) * _powers(_STEP_INVERSE, len(raw))[cuts])
    chunks = digests << np.uint64(8) | (ends - cuts).astype(np.uint64)
    order = np.lexsort((chunks, owner))
    chunks, owner = chunks[order], owner[order]
    keep = np.append(True, (chunks[1:] != chunks[:-1]) | (owner[1:] != owner[:-1]))
    chunks, owner = chunks[keep].astype(">u8"), owner[keep]
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [chunks[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]


def containment(a: bytes, b: bytes) -> float:
    """The share, by length, of the shorter text's distinct chunks that the other text has; two empty texts give 1."""
    if a == b:
        return 1.0
    x, y = np.frombuffer(a, ">u8").astype(np.uint64), np.frombuffer(b, ">u8").astype(np.uint64)
    weight = lambda chunks: int((chunks & np.uint64(255)).sum())
    least = min(weight(x), weight(y))
    return weight(np.intersect1d(x, y, assume_unique=True)) / least if least else 0.0


def fingerprints(texts: pa.Array) -> list[bytes]:
    return [f for a, b in slices(texts) for f in chunk_sets(texts.slice(a, b - a))]


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and `fingerprint` (hexadecimal) per row. Null and empty texts have an empty one; equal texts have equal ones."""

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch.column("id"), "fingerprint": pa.array([f.hex() for f in fingerprints(batch.column("text"))], pa.string())})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(printed, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col)
