"""Cleaning of a text corpus and packing it for training, in stages.

Each stage takes the session, the documents that the stage before kept, and the folder
of the other tables, and returns the documents it keeps; the last one returns the packed
sequences. Between stages the documents are written to the shared folder and read again."""

from pyspark.sql import DataFrame, SparkSession

from casatel.llm import toxicity
from casatel.llm.decontaminate import drop_leaked
from casatel.llm.lines import drop_repeated_lines
from casatel.llm.near_duplicates import keep_one_of_each
from casatel.llm.packing import pack
from casatel.llm.queries import read
from casatel.llm.storage import stored
from casatel.llm.tokens import read_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity scores accept, learnt from all labels."""
    return toxicity.keep_clean(docs, toxicity.fit(docs, read(spark, sf_dir, "labels")))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat."""
    return drop_repeated_lines(docs).select(*docs.columns)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, read(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences."""
    return pack(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
