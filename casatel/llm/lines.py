"""Line deduplication over a corpus.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case. Keys of at least `min_chars` characters that occur in at least
`min_docs` documents lose all their lines, except those in the document with the
largest id that holds the key. The other lines stay, joined by line feeds."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casatel.llm.skew import join_split
from casatel.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def fold_ascii(text: Column) -> Column:
    """A-Z in lower case, other letters as they are; pure ASCII takes the quick way."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with the repeated lines dropped from its text, plus `n_lines` (before) and `n_dropped`.

    A null or empty text is one empty line. Rows that repeat an id count as one document, and so do
    all rows with a null id, which comes before every other. An extra column named like an added one
    is replaced. Only keys, ids and line numbers are grouped, and each text moves once."""
    texts = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
    )
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    lines = texts.select("id", "version", F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
    keyed = lines.withColumn("line", F.trim("line", F.lit(WHITE_SPACE))).where(F.char_length("line") >= min_chars)
    # Two 64-bit hashes stand for the key: a false match is out of reach at any corpus size.
    keyed = keyed.withColumn("line", fold_ascii(F.col("line"))).select(
        "id", "version", "at", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2")
    )
    repeated = (
        keyed.groupBy("key", "key2", "id").agg(F.lit(1).alias("one"))
        .groupBy("key", "key2").agg(F.count("one").alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    dropped = (
        join_split(keyed, stored(repeated, "repeated-lines"), ["key", "key2"], "docs").where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("of"), F.col("version").alias("of_version")).agg(F.collect_set("at").alias("gone"))
    )
    both = texts.join(dropped, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    split = both.withColumn("lines", F.split(text, "\n", -1))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.array_join(F.transform(stay, lambda at: F.get("lines", at)), "\n")
    return split.select(
        F.col("doc").withField(text_col, F.when(F.col("gone").isNull(), text).otherwise(kept)).alias("doc"),
        F.size("lines").cast("long").alias("lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("gone"),
    ).select("doc.*", F.struct("lines", "gone").alias("_counts")).withColumns({
        "n_lines": F.col("_counts.lines"), "n_dropped": F.col("_counts.gone"),
    }).drop("_counts")
