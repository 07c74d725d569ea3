"""Removal of repeated passages against a search of all windows, on made-up texts."""

import random
import re

import pytest

from casatel.llm.passages import drop_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def plainly(texts: dict[int | None, str | None], window: int) -> dict:
    seen, found = set(), {}
    for key in sorted(texts, key=lambda k: (k is not None, k or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[key] or "")
        gone = set()
        for at in range(len(words) - window + 1):
            passage = tuple(words[at : at + window])
            if passage in seen:
                gone |= set(range(at, at + window))
            seen.add(passage)
        found[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return found


@pytest.mark.parametrize("window, letters", [(4, 2), (6, 2), (20, 1)])
def test_kept_words_equal_a_search_of_all_windows(spark, window, letters):
    rng = random.Random(window)
    passages = [" ".join(f"p{rng.randrange(99)}" for _ in range(window + k)) for k in range(-1, 12)]
    part = lambda: rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices("aAé"[: letters + 1], k=rng.randint(1, 9)))
    texts = {i: rng.choice([" ", "\n\t"]).join(part() for _ in range(rng.randint(0, 12))) for i in range(80)}
    texts |= {None: passages[-1], 90: None, 91: "", 92: " \n ", 93: "again " * 300, 94: texts[5], 95: texts[5]}
    rows = [(i, t, "x") for i, t in texts.items()]
    found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == plainly(texts, window)


def test_rows_that_repeat_count_as_one(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, "new " + text, "x")], SCHEMA)
    assert sorted(r.text for r in drop_repeated_passages(docs).collect()) == ["new", text, text]
    assert drop_repeated_passages(docs.limit(0)).count() == 0
