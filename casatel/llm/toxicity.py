"""Toxicity scores from the nearest labelled examples.

Labelled documents become TF-IDF vectors over the terms whose presence goes with
the toxic label: whole words, and word stems of 4 to 7 letters, which catch the
inflected forms of a word. A document is scored by exact cosine search for its nearest
examples in an inverted index with block maxima: blocks are visited from the
highest possible similarity down, and the search ends when no block left can beat
the examples found. Closer examples have more votes, and the share of toxic votes,
smoothed towards the base rate, is the score."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TERM = re.compile(r"[^\W_]+")
BLOCK = 64


STEMS = range(4, 8)


def terms_of(word: str) -> list[str]:
    """The word itself and its stems, each marked with a star."""
    return [word, *(word[:n] + "*" for n in STEMS if n < len(word))]


def term_counts(text: str | None, known: dict[str, int], openings: set[str]) -> dict[int, int]:
    """How often each known term occurs in the lower-cased text, by the term's number.

    `openings`: the first letters of all known terms, which spare most words the look at their stems."""
    first = STEMS[0]
    hits = [w for w in _TERM.findall((text or "").lower()) if w[:first] in openings]
    return Counter([known[t] for w in hits for t in terms_of(w) if t in known])


def openings_of(terms: list[str]) -> set[str]:
    return {t.rstrip("*")[: STEMS[0]] for t in terms}


class ExampleIndex:
    """Distinct example vectors in blocks, with each term's postings and its largest weight per block."""

    def __init__(self, terms: list[str], idf: list[float], examples: list[tuple[list[int], list[int], int, int, int]]):
        """`examples`: term numbers, counts, number of documents, toxic ones among them, and one document's id."""
        self.known = {t: i for i, t in enumerate(terms)}
        self.openings = openings_of(terms)
        self.terms, self.idf = terms, np.array(idf)
        plain = [e for e in examples if not e[0]]
        examples = sorted(e for e in examples if e[0])
        self.docs = np.array([e[2] for e in examples], dtype=float)
        self.toxic = np.array([e[3] for e in examples], dtype=float)
        self.ids = [e[4] for e in examples]
        total, toxic = sum(e[2] for e in plain) + self.docs.sum(), sum(e[3] for e in plain) + self.toxic.sum()
        self.base = toxic / total if total else 0.0
        # Texts without any informative term are judged by the examples without one.
        self.plain = (sum(e[3] for e in plain) + self.base) / (sum(e[2] for e in plain) + 1)
        postings: dict[int, list[tuple[int, float]]] = {}
        for at, e in enumerate(examples):
            for t, w in self.vector(dict(zip(e[0], e[1], strict=True))).items():
                postings.setdefault(t, []).append((at, w))
        self.blocks = (len(examples) + BLOCK - 1) // BLOCK
        self.postings = {}
        for t, entries in postings.items():
            at, weight = np.array([e[0] for e in entries]), np.array([e[1] for e in entries])
            most = np.zeros(self.blocks)
            np.maximum.at(most, at // BLOCK, weight)
            self.postings[t] = at, weight, np.searchsorted(at, np.arange(self.blocks + 1) * BLOCK), most

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        weights = {t: (1 + math.log(c)) * self.idf[t] for t, c in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def nearest(self, counts: dict[int, int], k: int) -> list[tuple[float, int]]:
        """The k most similar examples as (cosine, example number), exactly; ties go to the lower number."""
        query = [(w, self.postings[t]) for t, w in self.vector(counts).items() if t in self.postings]
        bound = np.zeros(self.blocks)
        for w, (_, _, _, most) in query:
            bound += w * most
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(best) == k and bound[block] < -best[-1][0] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for w, (at, weight, starts, _) in query:
                s = slice(starts[block], starts[block + 1])
                scores[at[s] - block * BLOCK] += w * weight[s]
            found = np.flatnonzero(scores > 0)
            best = sorted(best + [(-round(scores[i], 12), int(block) * BLOCK + int(i)) for i in found])[:k]
        return [(-s, i) for s, i in best]

    def score(self, counts: dict[int, int], k: int) -> tuple[float, list[int]]:
        """Smoothed share of toxic votes, and the ids of the nearest examples as evidence."""
        near = self.nearest(counts, k) if counts else []
        if not near:
            return self.plain, []
        votes = np.array([1 / (1.05 - s) for s, _ in near])
        at = [i for _, i in near]
        return float((votes @ self.toxic[at] + self.base) / (votes @ self.docs[at] + 1)), [self.ids[i] for i in at[:3]]


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_terms: int = 1_000, id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "toxic") -> ExampleIndex:
    """An index of at most about `max_examples` labelled documents, drawn by a hash of their id.

    Rows without a label are no examples. A term is informative if the likelihood ratio test links
    it to the label beyond what chance gives among so many terms and most of its documents are toxic; at most `max_terms` are kept."""
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    count = known.count()
    share = min(1.0, max_examples / max(count, 1))
    known = known.where(F.pmod(F.xxhash64("id", F.lit("example")), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Only the ids drawn are sent around: the texts, which may be any number, are picked where they are.
    examples = texts.join(F.broadcast(known), "id")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                words = set(_TERM.findall((text or "").lower()))
                seen[int(label > 0)].update({t for w in words for t in terms_of(w)} | {""})  # "" counts the documents
            for label, counts in seen.items():
                yield pa.record_batch({
                    "term": pa.array(list(counts), pa.string()), "docs": pa.array(list(counts.values()), pa.int64()),
                    "toxic": pa.array([n * label for n in counts.values()], pa.int64()),
                })

    seen = examples.mapInArrow(terms, "term string, docs long, toxic long").groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    seen = seen.where(F.col("docs") > 2).persist()
    totals = seen.where("term = ''").first()
    if totals is None or not totals.toxic:
        return ExampleIndex([], [], [])
    part = lambda seen_, wanted: F.when(seen_ > 0, seen_ * F.log(seen_ / wanted)).otherwise(0.0)
    rate, clean = totals.toxic / totals.docs, F.col("docs") - F.col("toxic")
    ratio = 2 * (part(F.col("toxic"), F.col("docs") * rate) + part(clean, F.col("docs") * max(1 - rate, 1e-9)))
    chance = 1.5 * math.log(max(seen.count(), 2))
    chosen = (
        seen.where("term != ''").withColumn("ratio", ratio).where((F.col("ratio") > chance) & (F.col("toxic") * 2 > F.col("docs")))
        .orderBy(F.desc("ratio"), "term").limit(max_terms).collect()
    )
    seen.unpersist()
    names = [r.term for r in chosen]
    numbers, openings = {t: i for i, t in enumerate(names)}, openings_of(names)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [sorted(term_counts(t, numbers, openings).items()) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({
                "id": batch.column("id").cast(pa.string()), "label": batch.column("label").cast(pa.int64()),
                "terms": pa.array([[t for t, _ in c] for c in counts], pa.list_(pa.int32())),
                "counts": pa.array([[n for _, n in c] for c in counts], pa.list_(pa.int32())),
            })

    distinct = (
        examples.mapInArrow(vectors, "id string, label long, terms array<int>, counts array<int>")
        .groupBy("terms", "counts").agg(F.count("*").alias("docs"), F.sum("label").alias("toxic"), F.min("id").alias("id")).collect()
    )
    idf = [math.log((totals.docs + 1) / (r.docs + 1)) + 1 for r in chosen]
    return ExampleIndex(names, idf, [(r.terms, r.counts, r.docs, r.toxic, r.id) for r in distinct])


def score(docs: DataFrame, index: ExampleIndex, neighbours: int = 15, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `score` (0 to 1), `predicted` (1 at `threshold` or more) and `evidence` (ids of the nearest examples) per row.

    Null and empty texts, and texts without an informative term, get the rate of such examples."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known = shared.value, {}
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                counts = term_counts(text, index.known, index.openings)
                key = tuple(sorted(counts.items()))
                if key not in known:
                    if len(known) > 50_000:
                        known.clear()
                    known[key] = index.score(counts, neighbours)
                found.append(known[key])
            yield pa.record_batch({
                "id": batch.column("id"), "score": pa.array([s for s, _ in found], pa.float64()),
                "predicted": pa.array([int(s >= threshold) for s, _ in found], pa.int32()),
                "evidence": pa.array([e for _, e in found], pa.list_(pa.string())),
            })

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scored, f"id {kind}, score double, predicted int, evidence array<string>").withColumnRenamed("id", id_col)


def keep_clean(docs: DataFrame, index: ExampleIndex, neighbours: int = 15, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """`docs` without the rows whose text scores `threshold` or more; every column stays as it is."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = shared.value
            counts = [term_counts(t, index.known, index.openings) for t in batch.column(text_col).to_pylist()]
            yield batch.filter(pa.array([index.score(c, neighbours)[0] < threshold for c in counts], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
