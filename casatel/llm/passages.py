"""Removal of passages that stand word for word in an earlier place of the corpus.

A window of `window` words always holds one whole block of half as many words, if a text is
cut into such blocks from its start. So the blocks are the anchors: each text's own blocks
are listed once, and every place of every text is probed for them. Around the hits, whole windows
are compared; windows that follow each other make up the longest repeated passage.

Everything runs as DataFrame operations on hashes. A passage in any number of texts costs
one row per place, never pairs of places."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casatel.llm.skew import join_split
from casatel.llm.storage import discard, stored
from casatel.session import configure

PASSES = 2


def _words(text: str | Column) -> Column:
    return F.filter(F.split(text, r"[ \t\n\x0B\f\r]+", -1), lambda w: w != "")


def _hash(size: int, kind: Callable[..., Column] = F.xxhash64) -> Column:
    """Hash of `size` words from place `at` on, of which `words` holds the hashes."""
    return kind(*(F.get("words", F.col("at") + k) for k in range(size)))


def numbered(ids: DataFrame) -> DataFrame:
    """The distinct rows of `ids` (`id`, `version`) with `doc`, their number in that order."""
    ranges = ids.distinct().repartitionByRange("id", "version").sortWithinPartitions("id", "version")
    lines = stored(ranges.withColumn("line", F.monotonically_increasing_id()), "document-ids").withColumn("part", F.shiftright("line", 33))
    parts = lines.groupBy("part").agg(F.count("*").alias("rows"), F.min("line").alias("first"))
    before = F.sum("rows").over(Window.partitionBy(F.lit(0)).orderBy("part")) - F.col("rows")
    # One row per range of documents, so as few as there were tasks.
    shifts = F.broadcast(parts.select("part", (before - F.col("first")).alias("shift")))
    return lines.join(shifts, "part").select("id", "version", (F.col("line") + F.col("shift")).alias("doc"))


def repeated_windows(hashed: DataFrame, window: int) -> DataFrame:
    """Per `doc` that has any, the `starts` of its windows whose words also stand earlier.

    `hashed` has `doc`, in whose order texts stand, and the hashes of all `words`. It is a stored table, which is
    discarded once the windows to compare are found."""
    size, texts = window // 2, hashed.where(F.size("words") >= window)
    # The place of every word of the corpus is one number, in which earlier means smaller.
    longest = (texts.agg(F.max(F.size("words"))).first()[0] or 0) + 1
    place = (F.col("doc") * longest + F.col("at")).alias("place")
    of_place = (F.expr(f"place div {longest}").alias("doc"), (F.col("place") % longest).cast("int").alias("at"))
    last = F.size("words") - size
    blocks = texts.select("doc", "words", F.explode(F.sequence(F.lit(0), last, F.lit(size))).alias("at"))
    part = lambda first: F.pmod(first, F.lit(PASSES)).cast("int").alias("part")
    blocks = blocks.select(part(F.get("words", F.col("at"))), _hash(size).alias("block"), place)
    index = stored(blocks.groupBy("part", "block").agg(F.min("place").alias("listed"), F.count("*").alias("times")), "blocks")

    probes = texts.select("doc", "words", F.posexplode("words").alias("at", "word")).where(F.col("at") <= last)
    hits = []
    for k in range(PASSES):  # only one pass has its shuffle on disk at a time
        some = probes.where(part(F.col("word")) == k).select(_hash(size).alias("block"), place)
        found = some.join(index.where(F.col("part") == k).drop("part"), "block")
        # A block that is listed once hits itself: that place counts only if another one hits it too.
        others = found.where((F.col("times") > 1) | (F.col("place") != F.col("listed")))
        hits.append(stored(others.select("place", F.when(F.col("times") == 1, F.col("listed")).alias("listed")), "hits"))
    found = reduce(DataFrame.union, hits)
    places = found.select("place").union(found.where("listed is not null").select("listed").distinct()).select(*of_place)

    # Windows around a run of hits start at the hits themselves and at up to `size` places before its first one.
    discard(index)
    near = stored(places.groupBy("doc").agg(F.collect_set("at").alias("hits")), "hits-by-document")
    discard(*hits)
    first = F.array_except("hits", F.transform("hits", lambda at: at + 1))
    before = F.flatten(F.transform(first, lambda at: F.sequence(at - size, at - 1)))
    windows = []
    for k in range(PASSES):
        starts = texts.where(F.pmod("doc", F.lit(PASSES)) == k).join(near, "doc").select("doc", "words", F.explode(F.array_union("hits", before)).alias("at"))
        starts = starts.where((F.col("at") >= 0) & (F.col("at") <= F.size("words") - window))
        # Two hashes stand for the words: a false match is out of reach at any corpus size.
        windows.append(stored(starts.select(_hash(window).alias("key"), _hash(window, F.hash).alias("key2"), place), "windows"))
    every = reduce(DataFrame.union, windows)
    discard(near, hashed)
    repeated = every.groupBy("key", "key2").agg(F.min("place").alias("earliest"), F.count("*").alias("times")).where("times > 1")
    repeated = stored(repeated, "repeated-windows")
    later = join_split(every, repeated, ["key", "key2"], "times").where("place != earliest").select(*of_place)
    starts = stored(later.groupBy("doc").agg(F.collect_set("at").alias("starts")), "repeated-starts")
    discard(*windows, repeated)
    return starts


def drop_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the words of passages that stand earlier, plus `n_words` (before) and `n_removed`.

    Words are runs of characters other than ASCII white space; those that stay are joined by one space. Earlier means in
    a row of a smaller id (null is the smallest; rows of one id are ordered by a hash of their text) or before in the same
    text. Rows that repeat both id and text are one text, so all keep what it keeps. Null and empty texts have no words.
    An extra column named like an added one is replaced. `window` must be even."""
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    configure(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_version"))
    numbers = numbered(rows.select(F.col("_id").alias("id"), F.col("_version").alias("version")))
    same = F.col("_id").eqNullSafe(F.col("id")) & (F.col("_version") == F.col("version"))
    hashed = rows.select("_id", "_version", F.transform(_words(F.col("row")[text_col]), lambda word: F.xxhash64(word)).alias("words"))
    texts = stored(hashed.join(numbers, same).select("doc", "words"), "word-hashes")
    starts = repeated_windows(texts, window).join(numbers, "doc")
    ends = F.array_except("starts", F.transform("starts", lambda at: at - 1))
    gone = F.array_union("starts", F.flatten(F.transform(ends, lambda at: F.sequence(at, at + window - 1))))
    split = rows.join(starts, same, "left").select(
        "row", F.coalesce(_words(F.col("row")[text_col]), F.array().cast("array<string>")).alias("words"), gone.alias("gone")
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("words") - 1), F.col("gone"))
    left = F.when(F.col("gone").isNull(), F.col("words")).otherwise(F.transform(stay, lambda at: F.get("words", at)))
    counts = F.struct(F.size("words").cast("long").alias("n_words"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
    found = split.select(F.col("row").withField(text_col, F.array_join(left, " ")).alias("row"), counts.alias("_counts"))
    return found.select("row.*", "_counts").withColumns({n: F.col(f"_counts.{n}") for n in ("n_words", "n_removed")}).drop("_counts")
