"""Groups of documents that share most of their word shingles.

Signatures of min-hashes stand in a forest of prefix trees. Two texts are candidates
if they share a prefix in any tree; prefixes are shortened from the deepest until the
chance of missing a pair at the threshold is below 1 - `recall`. Candidates are then
verified by the exact Jaccard similarity of their shingles.

Texts that are equal are one node. A prefix group of any size gives one edge per text,
never all pairs; verification compares the texts of a candidate component in blocks, and
puts out each text's number of links and its group, not the pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casatel.llm.components import components
from casatel.llm.storage import stored
from casatel.llm.words import distinct_shingles, mix, shingle_hashes, slices

TREES, DEEPEST, BLOCK = 32, 10, 1024


def prefix_depth(similarity: float, recall: float, trees: int = TREES, deepest: int = DEEPEST) -> int:
    """The longest prefix under which a pair of that similarity meets in some tree with probability `recall` or more."""
    depth = deepest
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def prefixes(texts: pa.Array, shingle_words: int, depth: int, trees: int = TREES) -> np.ndarray:
    """The prefix of each text's signature in each tree, as 64-bit hashes; rows of texts without words are 0."""
    found = np.zeros((len(texts), trees), dtype=np.uint64)
    factors = mix(np.arange(1, 2 * trees * depth + 1, dtype=np.uint64)).astype(np.uint32)
    for a, b in slices(texts, 1 << 21):
        hashes, bounds = shingle_hashes(texts.slice(a, b - a), shingle_words)
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            continue
        low, at = (hashes >> np.uint64(32)).astype(np.uint32), bounds[full]
        scratch = np.empty_like(low)
        for k in range(trees * depth):
            np.multiply(low, factors[2 * k] | np.uint32(1), out=scratch)
            np.bitwise_xor(scratch, factors[2 * k + 1], out=scratch)
            least = np.minimum.reduceat(scratch, at).astype(np.uint64)
            found[a + full, k // depth] = mix(found[a + full, k // depth] ^ least) + np.uint64(k + 1)
    return found


def similar(owner: np.ndarray, hashes: np.ndarray, n: int, min_similarity: float) -> np.ndarray:
    """Which of n texts have a Jaccard similarity of at least `min_similarity`, from their distinct shingles."""
    sizes = np.bincount(owner, minlength=n)
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    renumbered = np.cumsum(times > 1) - 1
    row, column = owner[shared], renumbered[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        held = np.zeros((n, width), dtype=np.float32)
        held[row[part], column[part] - first] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes[None, :] - common
    return common >= min_similarity * np.maximum(union, 1) - 1e-6 * union


def linked(group: pd.DataFrame, shingle_words: int, min_similarity: float) -> pd.DataFrame:
    """Links and group within each component of a slot. Texts of two blocks are only compared across."""
    group = group.drop_duplicates(["component", "node"]).sort_values(["component", "node"], ignore_index=True)
    hashes, owner = distinct_shingles(pa.array(group["text"], pa.large_string()), shingle_words)
    edges = np.flatnonzero(np.diff(group["component"], prepend=group["component"].iloc[0] - 1))
    nodes, blocks, out = group["node"].to_numpy(), group["block"].to_numpy(), []
    for a, b in zip(edges, [*edges[1:], len(group)], strict=True):
        part = slice(*np.searchsorted(owner, [a, b]))
        near = similar(owner[part] - a, hashes[part], b - a, min_similarity)
        np.fill_diagonal(near, False)
        if blocks[a:b].min() != blocks[a:b].max():
            near &= blocks[a:b, None] != blocks[None, a:b]
        root = np.arange(b - a)
        while True:
            lower = np.minimum(root, np.where(near, root[None, :], b - a).min(axis=1))
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        out.append(pd.DataFrame({"node": nodes[a:b], "root": nodes[a:b][root], "links": near.sum(axis=1)}))
    return pd.concat(out)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8, recall: float = 0.9999,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id_col`, `version` (hash of the text), `class_id`, `n_links` and `stays`.

    `class_id` is the smallest id in the document's group, `n_links` the number of other texts that are similar to its
    text. Equal texts are in one group. Null and empty texts, and those without words, are equal to their like only.
    A null id comes before every other. `stays` marks the document that stands for its group."""
    depth = prefix_depth(min_similarity, recall)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = prefixes(batch.column("text"), shingle_words, depth).view(np.int64)
            trees = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), TREES).cast(pa.list_(pa.int64()))
            yield pa.record_batch({"id": batch.column("id"), "version": batch.column("version"), "version2": batch.column("version2"), "trees": trees})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.xxhash64(F.lit(1), text_col).alias("version2"), F.col(text_col).alias("text"))
    signatures = stored(rows.mapInArrow(signed, f"id {kind}, version long, version2 long, trees array<long>"), "signatures")
    least = signatures.groupBy("version", "version2").agg(F.min("id").alias("first"))
    texts = stored(least.withColumn("node", F.monotonically_increasing_id()), "texts")

    # Copies give the same prefixes; distinct() folds them before anything moves.
    keyed = signatures.select("version", "version2", F.posexplode("trees").alias("tree", "prefix")).where("prefix != 0").distinct()
    keyed = keyed.join(texts.select("version", "version2", "node"), ["version", "version2"]).select("tree", "prefix", "node")
    met = keyed.groupBy("tree", "prefix").agg(F.min("node").alias("lowest"), F.count("*").alias("texts")).where("texts > 1")
    candidates = stored(components(keyed.join(met, ["tree", "prefix"]).select(F.col("node").alias("a"), F.col("lowest").alias("b"))), "candidates")

    sized = candidates.join(candidates.groupBy("root").count(), "root").withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    slots = max(1, candidates.count() // BLOCK)
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    sized = sized.withColumn("block", block).join(texts, "node")
    whole = rows.join(sized, ["version", "version2"]).where(F.col("id").eqNullSafe(F.col("first")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    slotted = whole.select(F.col("root").alias("component"), "node", "block", "blocks", "text", other.alias("other")).select(
        "component", "node", "block", "text",
        F.when(F.col("blocks") == 1, F.lit(-1)).otherwise(F.col("component")).cast("long").alias("of"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(slots))).otherwise(F.least("block", "other")).alias("left"),
        F.when(F.col("blocks") == 1, F.lit(0)).otherwise(F.greatest("block", "other")).alias("right"),
    )
    compare = lambda group: linked(group, shingle_words, min_similarity)
    links = stored(slotted.groupBy("of", "left", "right").applyInPandas(compare, "node long, root long, links long"), "links")
    groups = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (
        texts.join(groups, "node", "left").join(links.groupBy("node").agg(F.sum("links").alias("n_links")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    best = F.min(F.struct("first", "version", "version2")).alias("best")
    named = named.join(named.groupBy("root").agg(best), "root").select("version", "version2", "best", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    joined = signatures.select("id", "version", "version2").join(named, ["version", "version2"])
    stays = F.struct("id", "version", "version2").eqNullSafe(F.col("best"))
    return joined.select(F.col("id").alias(id_col), "version", F.col("best.first").alias("class_id"), "n_links", stays.alias("stays"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """`docs` with one document of each group: the one with the smallest id, and one row where rows repeat it."""
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, **options)
    chosen = groups.where("stays").select(F.col(id_col).alias("_id"), F.col("version").alias("_of")).distinct()
    marked = docs.withColumn("_version", F.xxhash64(text_col))
    kept = marked.join(chosen, marked[id_col].eqNullSafe(F.col("_id")) & (F.col("_version") == F.col("_of")), "left_semi")
    return kept.dropDuplicates([id_col, "_version"]).select(*docs.columns)
