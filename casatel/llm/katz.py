"""Katz back-off n-gram language model of a corpus, and the scores of texts under it.

Counts of n-grams are discounted by Good-Turing estimates; where all counts of a context are
too high for these, each loses half an occurrence. What the discounts free in a context
goes to the words never seen there, in proportion to their probability in the
context without its first word; the back-off weight normalises this exactly. Single
words use add-one counts with one more word for all unknown ones. A text's tokens are its
words, between ASCII white space and with A-Z in lower case, and then one end token.

The n-grams of a corpus take more room than its texts, so they are never stored. A model keeps the
counts of single words and the discounts. Texts are scored in a few passes, each over the n-grams of some
words: the n-grams that follow a word are counted where the tokens that follow it are looked up. Texts that were
learnt from and are scored too are sent there once, for both."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casatel.llm.storage import discard, stored
from casatel.llm.words import mix, slices, word_hashes

DISCOUNTED = 5
PASSES = 4
BUCKET_TOKENS = 1 << 20
FREQUENT_WORDS = 1 << 20
_END, _BEGIN = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_WORD_COUNT, _AFTER_FREQUENT, _LEARNT, _LEARNT_AND_SCORED, _SCORED = range(5)
_BLOCK = 1 << 18
_HELD_BYTES = 1 << 26
_SLICE_BYTES = 1 << 20
_PACKED = "bucket int, kind int, records binary"


def _tokens(texts: pa.Array, order: int, chosen: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, below them those of the 1 to `order` - 1 tokens before each, and the number of each token's text.

    The begin of a text fills up. `chosen` tells from the token before whether a token is wanted."""
    words, bounds = word_hashes(texts)
    tokens = np.insert(words, bounds[1:], _END)
    starts = bounds[:-1] + np.arange(len(texts))
    before = np.append(_BEGIN, tokens[:-1])
    before[starts] = _BEGIN
    at = np.flatnonzero(chosen(before)) if chosen else np.arange(len(tokens))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds) + 1)[at]
    place = at - starts[owner]
    found = np.empty((order, len(at)), dtype=np.uint64)
    found[0] = tokens[at]
    for back in range(1, order):
        found[back] = np.where(place >= back, tokens[np.maximum(at - back, 0)], _BEGIN)
    return found, owner


def _contexts(words: np.ndarray) -> list[np.ndarray]:
    """For each length from 0, the hash of that many tokens before each token."""
    found = [np.zeros(words.shape[1], dtype=np.uint64)]
    for back in range(1, len(words)):
        found.append(mix(found[-1] * np.uint64(3) + words[back] + np.uint64(back)))
    return found


def _grams(words: np.ndarray, context: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(3) + words[0])


def _summed(rows: np.ndarray) -> np.ndarray:
    """Each n-gram once, by hash; the first row has how often it occurs."""
    keys = _grams(rows[1:], _contexts(rows[1:])[-1])
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    found = rows[:, order[first]]
    found[0] = np.add.reduceat(rows[0][order], first)
    return found


def _add(parts: list[np.ndarray], rows: np.ndarray) -> None:
    """Appends n-grams to those that wait to be counted; when these are many, equal ones become one."""
    parts.append(rows)
    if len(parts) > 8:
        parts[:] = [_summed(np.concatenate(parts, axis=1))]


def _packed(bucket: np.ndarray, rows: np.ndarray, kind: int = 0) -> Iterator[pa.RecordBatch]:
    """The columns of `rows` as one binary value per bucket and block; single rows would cost Spark far more than the work on them."""
    order = np.argsort(bucket, kind="stable")
    bucket, records = bucket[order].astype(np.int32), np.ascontiguousarray(rows[:, order].T)
    for at in range(0, len(bucket), _BLOCK):
        block = bucket[at : at + _BLOCK]
        first = np.flatnonzero(np.diff(block, prepend=-1))
        ends = (np.append(first, len(block)) * records.shape[1] * 8).astype(np.int32)
        values = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(records[at : at + _BLOCK])])
        yield pa.RecordBatch.from_arrays([pa.array(block[first]), pa.array(np.full(len(first), kind, dtype=np.int32)), values], ["bucket", "kind", "records"])


def _find(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray, default: float) -> tuple[np.ndarray, np.ndarray]:
    """The values of the wanted keys, and which of these are among the sorted `keys`."""
    if not len(keys):
        return np.full(len(wanted), default), np.zeros(len(wanted), dtype=bool)
    if len(keys) > 1 << 12:  # in ascending order, searches of a large table stay in the processor's cache
        order = np.argsort(wanted)
        at = np.empty(len(wanted), dtype=np.int64)
        at[order] = np.searchsorted(keys, wanted[order])
    else:
        at = np.searchsorted(keys, wanted)
    at = np.minimum(at, len(keys) - 1)
    known = keys[at] == wanted
    return np.where(known, values[at], default), known


def _sliced(batches: Iterator[pa.RecordBatch], most: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column("text"), most):
            yield batch.slice(a, b - a)


def _word_counts(docs: DataFrame) -> DataFrame:
    """The words of texts, by hash, and how often each occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches, 4 * _SLICE_BYTES):  # the more text at once, the fewer rows
            words, times = np.unique(_tokens(batch.column("text"), 1)[0][0], return_counts=True)
            yield from pa.table({"word": words.view(np.int64), "times": times}).to_batches(100_000)

    return docs.mapInArrow(counted, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def _how_often(docs: DataFrame, n: int, buckets: int) -> DataFrame:
    """How many n-grams of `n` tokens occur once, twice and so on, per bucket of them."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            words, _ = _tokens(batch.column("text"), n)
            grams = _grams(words, _contexts(words)[-1])
            yield from _packed((grams % np.uint64(buckets)).astype(np.min_scalar_type(buckets)), grams[None])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.sort(np.concatenate([np.zeros(0, dtype=np.uint64), *(rows[0] for _, rows in _records(batches, 1))]))
        first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
        times, number = np.unique(np.diff(first, append=len(grams)), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(times), pa.array(number)], ["times", "number"])

    return docs.mapInArrow(hashed, _PACKED).repartitionById(buckets, "bucket").mapInArrow(counted, "times long, number long")


def discounts(seen: dict[int, int]) -> list[float]:
    """Good-Turing factors for counts 1 to 5, from how many n-grams occur r times.

    Where the estimates are not between 0 and 1, as in small corpora, half an occurrence is taken off."""
    last = (DISCOUNTED + 1) * seen.get(DISCOUNTED + 1, 0) / max(seen.get(1, 0), 1)
    found = []
    for r in range(1, DISCOUNTED + 1):
        better = (r + 1) * seen.get(r + 1, 0) / (r * max(seen.get(r, 0), 1))
        factor = (better - last) / (1 - last) if last < 1 else 0.0
        found.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return found


@dataclass
class _Buckets:
    """Where the n-grams that follow a word are counted: by the word, and for very frequent ones also by the token before it."""

    count: int
    passes: int
    frequent: np.ndarray
    spread: np.ndarray

    def deal(self, rows: np.ndarray, kind: int, turn: int) -> Iterator[pa.RecordBatch]:
        """The columns of `rows` that belong to this pass, packed by bucket."""
        spread = _find(self.frequent, rows[2], self.spread, 1)[0].astype(np.uint64)
        if kind in (_WORD_COUNT, _AFTER_FREQUENT):  # needed in all buckets of the word
            copies = spread.astype(np.int64)
            rows = np.repeat(rows, copies, axis=1)
            share = (np.arange(rows.shape[1]) - np.repeat(np.cumsum(copies) - copies, copies)).astype(np.uint64)
        else:
            share = mix(rows[3 if len(rows) > 3 else 1]) % spread
        bucket = (rows[2] % np.uint64(self.count) + share) % np.uint64(self.count)
        own = np.flatnonzero(bucket % np.uint64(self.passes) == turn)
        yield from _packed((bucket[own] // np.uint64(self.passes)).astype(np.min_scalar_type(self.count)), rows[:, own], kind)

    def chosen(self, turn: int) -> Callable[[np.ndarray], np.ndarray]:
        """Tells after which words tokens may belong to this pass."""
        return lambda before: (before % np.uint64(self.count) % np.uint64(self.passes) == turn) | _find(self.frequent, before, self.spread, 1)[1]


def _records(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """The columns that were packed, kind by kind, in blocks of bounded size."""
    kind, waiting, size = -1, [], 0
    for batch in batches:
        for new, value in zip(batch.column("kind").to_pylist(), batch.column("records")):
            if waiting and (new != kind or size >= _BLOCK):
                yield kind, np.concatenate(waiting).T.copy()
                waiting, size = [], 0
            kind = new
            waiting.append(np.frombuffer(value.as_buffer(), dtype=np.uint64).reshape(-1, width))
            size += len(waiting[-1])
    if waiting:
        yield kind, np.concatenate(waiting).T.copy()


@dataclass
class Model:
    """A trained model: its texts, which must stay as they are while it is used, the counts of their words and the discounts by n-gram length.

    The texts are column `text_col` of the rows of `docs` for which `learnt` holds."""

    docs: DataFrame
    text_col: str
    learnt: Column
    order: int
    counts: DataFrame
    tokens: int
    words: int
    factors: dict[int, list[float]]


def train(docs: DataFrame, order: int = 2, text_col: str = "text", where: Column | None = None) -> Model:
    """Counts all texts of `docs`, or those of the rows for which `where` holds. A null or empty text counts as its end token; repeated rows count again.

    To score texts that are partly learnt from, give all of them and `where`: `score` then reads them once for both."""
    learnt = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    texts = docs.where(learnt).select(F.col(text_col).alias("text"))
    counts = stored(_word_counts(texts), "katz-words")
    totals = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    factors = {}
    for n in range(2, order + 1):
        seen = stored(_how_often(texts, n, max(1, totals[0] // BUCKET_TOKENS)).where(F.col("times") <= DISCOUNTED + 1), "katz-seen")
        factors[n] = discounts({r[0]: r[1] for r in seen.groupBy("times").agg(F.sum("number")).collect()})
        discard(seen)
    return Model(docs, text_col, learnt, order, counts, totals[0], totals[1], factors)


def _sorted_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = counts.select("word", "times").toArrow()
    words = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], found.column("times").to_numpy()[order]


def _frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All words that occur at least so often that there are no more than `most` of them."""
    least, left = None, most
    for r in counts.groupBy("times").count().orderBy(F.desc("times")).collect():
        left -= r["count"]
        if left < 0:
            break
        least = r["times"]
    return _sorted_counts(counts.where(F.col("times") >= F.lit(least)))


def _looked_up(model: Model, frequent: tuple[np.ndarray, np.ndarray], answers: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function that counts the n-grams of a bucket and gives each text's part of the scores in it, dealt into `answers` buckets of texts."""
    width, order, factors = max(model.order, 2), model.order, {n: np.array([0, *d, 1.0]) for n, d in model.factors.items()}
    all_words = float(model.tokens + model.words + 1)

    def levels(grams: np.ndarray, after_frequent: np.ndarray, single: Callable[[np.ndarray], np.ndarray]) -> dict[int, tuple]:
        rows = {width: _summed(grams)}
        for n in range(width - 1, 1, -1):
            rows[n] = _summed(rows[n + 1][: n + 1])
        split = np.isin(rows[2][2], after_frequent[2])
        rows[2] = _summed(np.concatenate([rows[2][:, ~split], after_frequent[:3]], axis=1))
        found = {}
        for n in range(2, order + 1):
            times, words = rows[n][0].astype(np.int64), rows[n][1:]
            contexts = _contexts(words)
            known, at = np.unique(contexts[-1], return_inverse=True)
            least = np.full(len(known), np.iinfo(np.int64).max)
            np.minimum.at(least, at, times)
            # Every context must free something, or no unseen word could follow it.
            left = np.where(least[at] > DISCOUNTED, times - 0.5, times * factors[n][np.minimum(times, DISCOUNTED + 1)])
            p = left / np.bincount(at, times)[at] if len(at) else left
            # An n-gram that was seen was also seen without its first word, so its lower probability needs no backing off.
            lower = (single(words[0]) + 1) / all_words if n == 2 else _find(found[n - 1][0], _grams(words, contexts[-2]), found[n - 1][1], 0.0)[0]
            weight = (1 - np.bincount(at, p, len(known))) / np.maximum(1 - np.bincount(at, lower, len(known)), 1e-12)
            found[n] = _grams(words, contexts[-1]), p, known, weight
        return found

    def sums(rows: np.ndarray, tables: dict[int, tuple], single: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        words, times = rows[1:], single(rows[1])
        base = np.log10((times + 1) / all_words)
        contexts, score, open_ = _contexts(words), np.zeros(len(times)), np.arange(len(times))
        for n in range(order, 1, -1):
            keys, p, known, weight = tables[n]
            context = contexts[n - 1][open_]
            found, seen = _find(keys, _grams(words[:, open_], context), p, 1.0)
            score[open_] += np.log10(found)
            open_, context = open_[~seen], context[~seen]
            score[open_] += np.log10(np.maximum(_find(known, context, weight, 1.0)[0], 1e-300))
        score[open_] += base[open_]
        first = np.flatnonzero(np.diff(rows[0], prepend=~rows[0][:1]))  # a text's tokens mostly stand together
        parts = [np.diff(first, append=len(score)), np.add.reduceat((times > 0).astype(np.int64), first), np.add.reduceat(base, first), np.add.reduceat(score, first)]
        ids = rows[0][first]
        yield from _packed((ids % np.uint64(answers)).astype(np.min_scalar_type(answers)), np.stack([ids, *(x.view(np.uint64) for x in parts)]))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {kind: [np.zeros((width + 1, 0), dtype=np.uint64)] for kind in (_WORD_COUNT, _AFTER_FREQUENT, _LEARNT)}
        blocks, scored = _records(batches, width + 1), []
        with SpooledTemporaryFile(_HELD_BYTES) as held:  # tokens to be looked up once all n-grams are counted
            for kind, rows in blocks:
                if kind == _SCORED:
                    scored.append(rows)
                    break
                if kind == _LEARNT_AND_SCORED:
                    held.write(rows.T.tobytes())
                if kind >= _LEARNT:
                    kind, rows[0] = _LEARNT, 1
                if kind == _WORD_COUNT:
                    parts[kind].append(rows)
                else:
                    _add(parts[kind], rows)
            rare = np.concatenate(parts[_WORD_COUNT], axis=1)
            rare_words, first = np.unique(rare[1], return_index=True)
            rare_times = rare[0][first].astype(np.int64)

            def single(words: np.ndarray) -> np.ndarray:
                times, known = _find(*frequent[:1], words, frequent[1], 0)
                times[~known] = _find(rare_words, words[~known], rare_times, 0)[0]
                return times

            tables = levels(np.concatenate(parts[_LEARNT], axis=1), np.concatenate(parts[_AFTER_FREQUENT], axis=1), single)
            parts.clear()
            held.seek(0)
            while block := held.read(_BLOCK * (width + 1) * 8):
                yield from sums(np.frombuffer(block, dtype=np.uint64).reshape(-1, width + 1).T.copy(), tables, single)
        for rows in chain(scored, (rows for _, rows in blocks)):
            yield from sums(rows, tables, single)

    return looked_up


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of the parts of each text's scores."""
    whole = np.zeros((5, 0), dtype=np.uint64)
    for _, rows in _records(batches, 5):
        rows = np.concatenate([whole, rows], axis=1)
        order = np.argsort(rows[0])
        rows = rows[:, order]
        first = np.flatnonzero(np.diff(rows[0], prepend=~rows[0][:1]))
        kinds = (np.int64, np.int64, np.float64, np.float64)
        whole = np.stack([rows[0][first], *(np.add.reduceat(x.view(t), first).view(np.uint64) for x, t in zip(rows[1:], kinds))])
    columns = [x.view(t) for x, t in zip(whole, (np.int64, np.int64, np.int64, np.float64, np.float64))]
    yield from pa.table(columns, ["key", "n_tokens", "n_known", "base_score", "score"]).to_batches(100_000)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (add-one single words) and `score`, both log10.

    Rows that repeat an id are scored as one text after the other; null and empty texts have an end token only."""
    width, key, text = max(model.order, 2), F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text")
    if text_col == model.text_col and docs.sameSemantics(model.docs):
        rows = docs.select(key, text, F.when(model.learnt, _LEARNT_AND_SCORED).otherwise(_SCORED).alias("kind"))
    else:
        learnt = model.docs.where(model.learnt).select(F.lit(0).cast("long").alias("key"), F.col(model.text_col).alias("text"), F.lit(_LEARNT).alias("kind"))
        rows = learnt.unionByName(docs.select(key, text, F.lit(_SCORED).alias("kind")))
    frequent = _frequent_words(model.counts, FREQUENT_WORDS)
    # The begin of a text stands before as many tokens as there are ends.
    hot, times = _sorted_counts(model.counts.where(F.col("times") > BUCKET_TOKENS).withColumn("word", F.when(F.col("word") == int(_END.view(np.int64)), int(_BEGIN.view(np.int64))).otherwise(F.col("word"))))
    count = max(1, -(-model.tokens // BUCKET_TOKENS))
    buckets = _Buckets(count, min(PASSES, count), hot, -(-times // BUCKET_TOKENS))
    tasks = -(-count // buckets.passes)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches, 4 * _SLICE_BYTES):
            words, owner = _tokens(batch.column("text"), 2)
            distinct = np.unique(words[0])
            others = distinct[~_find(frequent[0], distinct, frequent[1], 0)[1]]
            learnt = (batch.column("kind").to_numpy() != _SCORED)[owner]
            found = np.concatenate([np.ones((1, words.shape[1]), dtype=np.uint64), words])
            for kind, chosen in ((_WORD_COUNT, _find(others, words[0], others, 0)[1]), (_AFTER_FREQUENT, learnt & np.isin(words[1], hot))):
                own = _summed(found[:, chosen])
                yield from _packed((own[1] % np.uint64(tasks)).astype(np.min_scalar_type(tasks)), own, kind)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {kind: [np.zeros((3, 0), dtype=np.uint64)] for kind in (_WORD_COUNT, _AFTER_FREQUENT)}
        for kind, rows in _records(batches, 3):
            _add(parts[kind], rows)
        for kind, rows in parts.items():
            columns = _summed(np.concatenate(rows, axis=1)).view(np.int64)
            yield from pa.table([np.full(columns.shape[1], kind, dtype=np.int32), *columns], ["kind", "pairs", "word", "before"]).to_batches(100_000)

    # What the buckets of a word need to know from elsewhere: how often rare words after it occur, and all pairs of a word that has several buckets.
    needed = None
    if model.words > len(frequent[0]) or len(hot):
        found = rows.select("text", "kind").mapInArrow(pairs, _PACKED).repartitionById(tasks, "bucket").sortWithinPartitions("kind")
        found = found.mapInArrow(counted, "kind int, pairs long, word long, before long").join(model.counts, "word", "left")
        times = F.when(F.col("kind") == _WORD_COUNT, F.coalesce("times", F.lit(0))).otherwise(F.col("pairs"))
        needed = stored(found.select("kind", times.alias("times"), "word", "before"), "katz-pairs")

    def dealt(turn: int) -> DataFrame:
        def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _sliced(batches):
                words, owner = _tokens(batch.column("text"), width, buckets.chosen(turn))
                keys, kinds = batch.column("key").to_numpy().view(np.uint64), batch.column("kind").to_numpy()
                found, kinds = np.concatenate([keys[owner][None], words]), kinds[owner]
                for kind in np.unique(kinds):
                    yield from buckets.deal(found[:, kinds == kind], kind, turn)

        def from_elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [batch.column(c).to_numpy().view(np.uint64) for c in ("times", "word", "before")]
                found, kinds = np.stack(columns + columns[:1] * (width - 2)), batch.column("kind").to_numpy()
                for kind in np.unique(kinds):
                    yield from buckets.deal(found[:, kinds == kind], kind, turn)

        found = rows.mapInArrow(tokens, _PACKED)
        return found.unionByName(needed.mapInArrow(from_elsewhere, _PACKED)) if needed else found

    parts = []
    for turn in range(buckets.passes):
        own = dealt(turn).repartitionById(tasks, "bucket").sortWithinPartitions("kind")
        found = own.mapInArrow(_looked_up(model, frequent, tasks), _PACKED).repartitionById(tasks, "bucket")
        parts.append(stored(found.mapInArrow(_added_up, "key long, n_tokens long, n_known long, base_score double, score double"), "katz-scores"))
    if needed:
        discard(needed)
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    whole = whole.groupBy("key").agg(*(F.sum(c).alias(c) for c in whole.columns[1:]))
    return docs.select(id_col).distinct().withColumn("key", F.xxhash64(id_col)).join(whole, "key").drop("key")
