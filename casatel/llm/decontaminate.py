"""Finding passages of benchmark items inside documents.

A document is compared with an item through windows of as many words as the item
has, laid where both share a five-word shingle. A join on the shingles gives the exact
weighted Jaccard similarity of every window and item that have one in common, a
shingle's weight being how often it occurs.

Everything runs as DataFrame operations. Windows with the same words, in however
many documents, are compared once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casatel.llm.storage import stored


def _words(text: str) -> Column:
    """Lower-case words between ASCII white space."""
    return F.filter(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+", -1), lambda w: w != "")


def _shingle_at(at: Column, size: int, words: str = "words") -> Column:
    return F.xxhash64(*(F.get(words, at + k) for k in range(size)))


def _shingled(pieces: DataFrame, keys: list[str], size: int) -> DataFrame:
    """One row per key and shingle, with its weight (how often it occurs)."""
    return (
        pieces.select(*keys, "words", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
        .select(*keys, _shingle_at(F.col("at"), size).alias("shingle"))
        .groupBy(*keys, "shingle").agg(F.count("*").alias("weight"))
    )


def find_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and item found in it: `id_col`, `version` (hash of the text), `item_id`, `similarity`, `start_word`.

    Null and empty texts hold nothing; items of fewer than `shingle_words` words have no shingle and match
    nothing. Rows that repeat an id or a text are each searched; equal rows give one result row."""
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), _words(text_col).alias("words"))
    texts = texts.where(F.size("words") >= shingle_words)
    wanted = items.select(F.col(item_id_col).alias("item_id"), _words(item_text_col).alias("words")).where(F.size("words") >= shingle_words)
    marks = (
        wanted.select("words", F.size("words").alias("size"), F.explode(F.sequence(F.lit(0), F.size("words") - shingle_words)).alias("offset"))
        .select("size", "offset", _shingle_at(F.col("offset"), shingle_words).alias("shingle")).distinct()
    )
    places = texts.select("id", "version", "words", F.posexplode("words").alias("at", "word")).where(F.col("at") <= F.size("words") - shingle_words)
    places = places.select("id", "version", "at", _shingle_at(F.col("at"), shingle_words).alias("shingle"))
    starts = stored(
        places.join(marks, "shingle").select("id", "version", "size", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")).distinct(),
        "benchmark-windows",
    )

    found = texts.join(
        starts.withColumnsRenamed({"id": "of", "version": "of_version"}),
        F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")),
    ).select("id", "version", "size", "start", F.slice("words", F.col("start") + 1, F.col("size")).alias("words")).where(F.size("words") >= shingle_words)
    found = stored(found.withColumn("content", F.sha2(F.array_join("words", " "), 256)), "benchmark-passages")
    windows = found.groupBy("size", "content").agg(F.any_value("words").alias("words"))

    total = F.size("words") - (shingle_words - 1)
    item_keys = ["size", "item_id", "item_version", "item_total"]
    wanted = wanted.select("item_id", "words", F.size("words").alias("size"), F.xxhash64("words").alias("item_version"), total.alias("item_total")).distinct()
    window_shingles = _shingled(windows.withColumn("total", total), ["size", "content", "total"], shingle_words)
    item_shingles = _shingled(wanted, item_keys, shingle_words).withColumnRenamed("weight", "item_weight")
    shared = (
        window_shingles.join(item_shingles, ["size", "shingle"])
        .groupBy("content", "total", *item_keys).agg(F.sum(F.least("weight", "item_weight")).alias("common"))
        .withColumn("similarity", F.col("common") / (F.col("total") + F.col("item_total") - F.col("common")))
        .where(F.col("similarity") >= min_similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("earliest")))
    return (
        found.join(shared, ["size", "content"]).groupBy("id", "version", "item_id").agg(best.alias("best"))
        .select(F.col("id").alias(id_col), "version", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.earliest")).alias("start_word"))
    )


def drop_leaked(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """`docs` without the rows whose text holds a benchmark item. `options` as for `find_leaks`."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    leaks = find_leaks(docs, items, **options).select(F.col(id_col).alias("_leak"), F.col("version").alias("_leak_version")).distinct()
    return docs.join(leaks, docs[id_col].eqNullSafe(F.col("_leak")) & (F.xxhash64(docs[text_col]) == F.col("_leak_version")), "left_anti")
