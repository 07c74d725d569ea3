"""The operators of this package applied to the whole tables of a folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casatel.llm import katz, toxicity
from casatel.llm.decontaminate import find_leaks
from casatel.llm.lines import drop_repeated_lines
from casatel.llm.near_duplicates import near_duplicate_groups
from casatel.llm.packing import pack
from casatel.llm.pages import extract_text
from casatel.llm.passages import drop_repeated_passages
from casatel.llm.tokens import count_section_tokens, read_tokenizer


def held_out(parts: int) -> Column:
    """Whether a document is kept from learning: one in `parts`, told by its id; never null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them; the rest is held out to measure it."""
    docs = read(spark, root, "documents")
    model = katz.train(docs, order=3, where=~held_out(7))
    return katz.score(docs, model).select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, similarity and the word at which the passage starts."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark")).drop("version")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of lines and dropped lines, and the digest of the text that stays."""
    kept = drop_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens, with the CRC-32 of its ids."""
    packed = pack(read(spark, root, "documents"), read_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; the rest is held out to measure it."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    index = toxicity.fit(docs, labels.where(~held_out(4)))
    scores = toxicity.score(docs, index)
    return scores.select("doc_id", held_out(4).alias("held_out"), "score", "predicted", "evidence")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies and how many other texts are similar to its own."""
    return near_duplicate_groups(read(spark, root, "documents")).select("doc_id", "class_id", "n_links")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_text(read(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(read(spark, root, "documents"), read_tokenizer())


def unrepeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of words and of those in passages that stand earlier, and the digest of the words that stay."""
    kept = drop_repeated_passages(read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
