"""Language-model and toxicity scores against plain restatements, on texts made up for the tests."""

import math
import random
import tracemalloc
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse
from zlib import crc32

import pyarrow as pa
from pyspark.sql import functions as F

from casatel.llm import katz, toxicity
from casatel.llm.queries import language_model_scores
from casatel.session import shared_dir

TEXTS = [(1, "the cat sat on the mat"), (2, "The cat ran"), (3, None), (4, ""), (5, "a dog sat on the mat mat"), (6, "the cat sat")]
SCHEMA = "doc_id long, text string, score string"


def plain_katz(train, texts):
    """Bigram Katz scores, straight from the definition."""
    tokens = lambda t: [*(t or "").lower().split(), "</s>"]
    words, pairs = Counter(), Counter()
    for t in train:
        x = tokens(t)
        words.update(x)
        pairs.update(zip(["<s>", *x], x))
    n, v = sum(words.values()), len(words)
    d = katz.discounts(Counter(pairs.values()))
    totals, least = Counter(), {}
    for (h, _), c in pairs.items():
        totals[h] += c
        least[h] = min(c, least.get(h, c))
    seen = {(h, w): (c - 0.5 if least[h] > 5 else c * (d[c - 1] if c <= 5 else 1)) / totals[h] for (h, w), c in pairs.items()}
    single = lambda w: (words[w] + 1) / (n + v + 1)

    def p(h, w):
        if (h, w) in seen:
            return seen[h, w]
        if h not in totals:
            return single(w)
        after = [x for g, x in seen if g == h]
        return (1 - sum(seen[h, x] for x in after)) / (1 - sum(map(single, after))) * single(w)

    for h in [*totals, "new"]:  # every context's probabilities sum to 1, one unknown word included
        assert abs(sum(p(h, w) for w in [*words, "new"]) - 1) < 1e-9
    return [sum(math.log10(p(h, w)) for h, w in zip(["<s>", *tokens(t)], tokens(t))) for t in texts]


def test_katz_scores_match_the_definition(spark):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in TEXTS], SCHEMA)
    found = {r.doc_id: r for r in katz.score(docs, katz.train(docs.where("doc_id < 6"))).collect()}
    expected = plain_katz([t for i, t in TEXTS if i < 6], [t for _, t in TEXTS])
    assert len(found) == len(TEXTS)
    for (i, t), e in zip(TEXTS, expected, strict=True):
        assert abs(found[i].score - e) < 1e-6, (i, t)
        assert found[i].n_tokens == len((t or "").split()) + 1
    assert katz.score(docs.limit(0), katz.train(docs.limit(0))).count() == 0


def test_unseen_words_after_a_context_of_high_counts_only(spark):
    train, texts = ["red fox"] * 7 + ["red hen"] * 6 + ["a cat"], ["red cat", "red fox", "red new"]
    rows = lambda found: spark.createDataFrame([(i, t, "extra") for i, t in enumerate(found)], SCHEMA)
    scores = {r.doc_id: r.score for r in katz.score(rows(texts), katz.train(rows(train), order=2)).collect()}
    assert all(abs(scores[i] - e) < 1e-6 for i, e in enumerate(plain_katz(train, texts)))
    assert min(scores.values()) > -6
    longer = katz.score(rows(texts), katz.train(rows(train), order=3)).collect()
    assert min(r.score for r in longer) > -8


def test_longer_contexts_give_a_probability(spark):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in TEXTS], SCHEMA)
    rows = katz.score(docs, katz.train(docs, order=3)).collect()
    assert len(rows) == len(TEXTS) and all(-100 < r.score < 0 for r in rows)


def made_up_texts(spark, n_texts, n_words):
    rng = random.Random(11)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(n_words)) for _ in range(n_texts)]
    return texts, spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_a_model_takes_less_room_than_its_texts(spark):
    texts, docs = made_up_texts(spark, 40, 1000)
    folder = Path(urlparse(shared_dir(spark)).path)
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = size()
    assert katz.score(docs, katz.train(docs, order=3)).count() == len(texts)
    assert size() - before < sum(map(len, texts))


def test_scores_do_not_depend_on_how_words_are_dealt(spark, monkeypatch):
    texts, docs = made_up_texts(spark, 60, 100)
    train = docs.where("doc_id % 3 > 0")
    found = []
    for bucket, frequent in ((1 << 20, 1 << 20), (300, 20)):  # the second splits frequent words and joins the counts of rare ones
        monkeypatch.setattr(katz, "BUCKET_TOKENS", bucket)
        monkeypatch.setattr(katz, "FREQUENT_WORDS", frequent)
        for order in (2, 3):
            found.append({r.doc_id: (r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in katz.score(docs, katz.train(train, order)).collect()})
    assert found[:2] == found[2:]
    expected = plain_katz([t for i, t in enumerate(texts) if i % 3], texts)
    assert all(abs(found[0][i][3] - e) < 1e-5 for i, e in enumerate(expected))


def test_texts_that_were_learnt_from_are_scored_like_others(spark, monkeypatch):
    _, docs = made_up_texts(spark, 60, 100)
    monkeypatch.setattr(katz, "BUCKET_TOKENS", 300)
    monkeypatch.setattr(katz, "FREQUENT_WORDS", 20)
    rounded = lambda scores: {r.doc_id: (r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in scores.collect()}
    some = F.col("doc_id") % 3 > 0
    together = rounded(katz.score(docs, katz.train(docs, order=3, where=some)))
    assert len(together) == 60 and together == rounded(katz.score(docs, katz.train(docs.where(some), order=3)))


def test_a_task_holds_the_tokens_of_little_text_at_once():
    text = " ".join(f"w{i}" for i in range(3000))
    batch = pa.record_batch({"text": [text] * 500})
    tracemalloc.start()
    try:
        n_tokens = sum(katz._tokens(part.column("text"), 3)[0].shape[1] for part in katz._sliced(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_tokens == 500 * 3001
    assert peak < 50_000_000


def test_pairs_of_frequent_words_are_counted_once_for_all_texts(spark, monkeypatch):
    texts = ["the cat sat"] * 400
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA).repartition(8)
    kept, write = [], katz.stored

    def noted(df, label):
        found = write(df, label)
        if label == "katz-pairs":
            kept.extend((r.word, r.before, r.times) for r in found.collect())
        return found

    monkeypatch.setattr(katz, "stored", noted)
    monkeypatch.setattr(katz, "BUCKET_TOKENS", 100)
    scores = katz.score(docs, katz.train(docs)).collect()
    assert sorted(times for *_, times in kept) == [400] * 4
    assert all(abs(r.score - e) < 1e-6 for r, e in zip(scores, plain_katz(texts, texts), strict=True))


def test_scores_of_a_corpus_look_two_words_back(spark, tmp_path):
    held_out = [i for i in range(100) if crc32(str(i).encode()) % 7 == 2][:2]
    train = [i for i in range(100) if crc32(str(i).encode()) % 7 != 2][:40]
    rows = [*zip(held_out, ["a x b", "a x d"]), *zip(train, ["a x b", "c x d"] * 20)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    scores = {r.doc_id: r.score for r in language_model_scores(spark, str(tmp_path)).collect()}
    assert scores[held_out[0]] > scores[held_out[1]] + 0.5


def test_nearest_examples_equal_a_full_search():
    rng = random.Random(3)
    examples = {}
    for i in range(400):
        terms = sorted(rng.sample(range(12), rng.randint(0, 4)))
        examples.setdefault((tuple(terms), tuple(rng.randint(1, 3) for _ in terms)), i)
    index = toxicity.ExampleIndex([f"t{i}" for i in range(12)], [1 + i / 7 for i in range(12)], [(list(t), list(c), 1, i % 2, str(i)) for (t, c), i in examples.items()])
    kept = sorted((list(t), list(c)) for t, c in examples if t)
    for _ in range(50):
        query = {t: rng.randint(1, 3) for t in rng.sample(range(12), 3)}
        q = index.vector(query)
        full = sorted(((round(sum(w * q.get(t, 0) for t, w in index.vector(dict(zip(*e))).items()), 9)) for e in kept), reverse=True)
        assert [round(s, 9) for s, _ in index.nearest(query, 10)] == [s for s in full[:10] if s > 0]


def test_toxic_texts_score_higher(spark):
    rng = random.Random(5)
    text = lambda bad: " ".join([rng.choice("lorem ipsum dolor sit amet elit".split()) for _ in range(30)] + ["grolkish"] * bad)  # made-up insult
    rows = [(i, text(i % 5 == 0), "x") for i in range(300)] + [(1000, None, "x"), (1001, "", "x"), (1001, "", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(201, None)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(found) == len(rows)
    assert all(r.predicted == (r.doc_id < 300 and r.doc_id % 5 == 0) and 0 <= r.score <= 1 for r in found)
    assert toxicity.keep_clean(docs, toxicity.fit(docs, labels)).count() == 243
    assert toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).where("predicted = 1").count() == 0


def test_learning_toxicity_does_not_shuffle_the_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "fine words" + " grolkish" * (i % 5 == 0), "x") for i in range(100)], SCHEMA)  # made-up insult
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int")
    plans, mapped = [], type(docs).mapInArrow

    def noted(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return mapped(rows, *args)

    monkeypatch.setattr(type(docs), "mapInArrow", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        index = toxicity.fit(docs, labels)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "grolkish" in index.terms
    assert plans and all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in plans)
