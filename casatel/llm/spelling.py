"""Spelling variants: rare words that differ in one character from a much more frequent one.

Each word, closed by an end mark, is rotated so that every character comes last once.
Words that differ in that character alone then start alike up to it, and the word without
it is that start itself, so sorting the starts brings all words within one replaced, added
or missing character side by side. A range of equal starts holds at most one word per
letter of the alphabet, however many words there are."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casatel.llm.lines import fold_ascii
from casatel.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
END = "\x00"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """One row per run of letters in the texts: `id_col` and `word`, with A-Z in lower case. Null and empty texts have none."""
    runs = F.regexp_extract_all(fold_ascii(F.col(text_col)), F.lit(letters), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word"))


def count_words(words: DataFrame, min_chars: int = 6, min_times: int = 5) -> DataFrame:
    """`word` and `n`, how often it occurs, of the words with at least that many characters and occurrences."""
    long = words.where(F.char_length("word") >= min_chars)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_times)


def neighbours(counts: DataFrame) -> DataFrame:
    """Per word that has any: `n_near`, the number of words one character away, and `best` (n, word), the most frequent of them.

    `counts` has a `word` once, with its `n`. Of equally frequent words, the first in code-point order is best."""
    size = F.char_length("word")
    rotated = counts.select("word", "n", F.explode(F.sequence(F.lit(1), size + 1)).alias("last"))
    before = F.substring("word", F.lit(1), F.col("last") - 1)
    after = F.substring("word", F.col("last") + 1, size)
    # In a run of equal characters, leaving out any one gives the same word: only the first of them stands for it.
    shorter = F.substring("word", F.col("last") - 1, F.lit(1)) != F.substring("word", F.col("last"), F.lit(1))
    skipped = rotated.where(F.col("last") <= size).select(
        F.concat(after, F.lit(END), before).alias("start"), "word", "n",
        F.lit(False).alias("whole"), ((F.col("last") == 1) | shorter).alias("counts"),
    )
    whole = rotated.select(
        F.concat(F.substring("word", F.col("last"), size), F.lit(END), before).alias("start"), "word", "n",
        F.lit(True).alias("whole"), F.lit(True).alias("counts"),
    )
    ranked = Window.partitionBy("start").orderBy(F.desc("n"), "word")
    everyone = Window.partitionBy("start")
    entry = F.struct("n", "word")
    scanned = skipped.union(whole).select(
        "word", "whole", "counts",
        F.when(F.row_number().over(ranked) == 1, F.lead(entry).over(ranked)).otherwise(F.first(entry).over(ranked)).alias("other"),
        F.count(F.when(~F.col("whole"), 1)).over(everyone).alias("skips"),
        F.count(F.when(~F.col("whole") & F.col("counts"), 1)).over(everyone).alias("longer"),
        F.count(F.when(F.col("whole"), 1)).over(everyone).alias("wholes"),
    ).where("other is not null")
    near = F.when(F.col("whole"), F.col("longer")).otherwise(F.col("skips") - 1 + F.when(F.col("counts"), F.col("wholes")).otherwise(0))
    best = F.min(F.struct((-F.col("other.n")).alias("n"), F.col("other.word").alias("word")))
    return scanned.groupBy("word").agg(F.sum(near).alias("n_near"), best.alias("_best")).select(
        "word", "n_near", F.struct((-F.col("_best.n")).alias("n"), F.col("_best.word").alias("word")).alias("best")
    )


def spelling_forms(words: DataFrame, min_chars: int = 6, min_times: int = 5, ratio: float = 5) -> DataFrame:
    """One row per distinct `word` of `words`: `form`, `root`, `n`, `n_near`, `form_n`.

    `form` is the most frequent word one character away, if it occurs at least `ratio` (over 1) times as often as the
    word itself. `root` follows forms to the last one; it is the word itself where it has none. Null words are left out,
    repeated rows count again, and no words give no rows."""
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or forms could go round in circles")
    counts = stored(count_words(words, min_chars, min_times), "word-counts")
    near = counts.join(neighbours(counts), "word", "left")
    is_form = F.col("best.n") >= ratio * F.col("n")
    forms = stored(near.select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.n")).alias("form_n"),
    ), "word-forms")
    most, least = forms.agg(F.max("n"), F.min("n")).first()
    steps = math.ceil(math.log(most / least, ratio)) if most else 0
    # Each step multiplies the count by `ratio` at least; each round doubles the steps taken.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
