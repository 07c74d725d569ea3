"""Spelling forms against a comparison of all pairs of words, on words made up for the test."""

import random

import pytest

from casatel.llm.spelling import spelling_forms, words_of


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def all_pairs(counts: dict[str, int], ratio: float) -> dict:
    found = {}
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if one_apart(w, v)]
        best = min(near, default=None)
        form = best[1] if best and -best[0] >= ratio * n else None
        found[w] = (form, n, len(near), -best[0] if form else None)
    root = lambda w: w if found[w][0] is None else root(found[w][0])
    return {w: (f[0], root(w), *f[1:]) for w, f in found.items()}


@pytest.mark.parametrize("letters", ["ab", "abcé"])
def test_forms_equal_a_comparison_of_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    counts = {"".join(rng.choices(letters, k=rng.randint(2, 6))): rng.choice([1, 1, 2, 3, 9, 40, 200]) for _ in range(90)}
    rows = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string")
    found = {r.word: tuple(r)[1:] for r in spelling_forms(rows, min_chars=2, min_times=1, ratio=2).collect()}
    assert found == all_pairs(counts, 2)


def test_words_are_runs_of_letters_with_plain_capitals_folded(spark):
    docs = spark.createDataFrame([(1, "The Été-CAFÉ, 2nd"), (1, "The Été-CAFÉ, 2nd"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in words_of(docs).collect()] == ["the", "Été", "cafÉ", "nd"] * 2
    assert spelling_forms(words_of(docs.limit(0))).count() == 0
