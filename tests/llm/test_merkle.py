"""Merkle manifest against a plain tree in memory."""

from hashlib import sha256

import pytest

from casatel.llm.merkle import folded, leaf, manifest

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()
encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"


def plain_tree(nodes: list[str], width: int) -> tuple[str, list[list[str]]]:
    """The top of the nodes, and each node's siblings on the way up."""
    places, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, p in enumerate(places):
            run = range(p - p % width, min(p - p % width + width, len(nodes)))
            beside[i] += [nodes[q] for q in run if q != p]
        places = [p // width for p in places]
        nodes = [H(*nodes[i : i + width]) for i in range(0, len(nodes), width)]
    return nodes[0], beside


@pytest.mark.parametrize("width", [2, 3])
def test_proofs_equal_those_of_a_plain_tree(spark, width, monkeypatch):
    monkeypatch.setattr("casatel.llm.merkle.STEPS", 2)  # small blocks, so that few rows climb several rounds
    sizes = {None: 1, "": 2, "de": 5, "en": 70, "Zé": 9, "fr": 16}
    rows = [(i, group, None if i % 5 == 0 else f"é{i}", "x") for i, group in enumerate(g for g, n in sizes.items() for _ in range(n))]
    rows += [(3, "de", "same", "x")] * 3 + [(None, "de", "", "x")]
    docs = spark.createDataFrame(rows, "id long, lang string, text string, root string")
    found = manifest(docs.withColumn("leaf", leaf("id", "lang", "text")), "lang", "id", width=width)
    found = found.withColumn("folded", folded("leaf", "path")).collect()

    groups: dict = {}
    for i, lang, text, _ in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, H(*map(encode, (i, lang, text)))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([x[2] for x in sorted(groups[g])], width) for g in order}
    root, above = plain_tree([trees[g][0] for g in order], width)
    expected = sorted((x[2], trees[g][0], root, "".join(own + above[k])) for k, g in enumerate(order) for x, own in zip(sorted(groups[g]), trees[g][1]))
    assert sorted((r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.path)) for r in found) == expected
    assert all(r.folded == root for r in found)


def test_an_empty_table_and_a_single_row(spark):
    one = spark.createDataFrame([(1, "a")], "id long, lang string").withColumn("leaf", leaf("id"))
    assert manifest(one.limit(0), "lang", "id").count() == 0
    found = manifest(one, "lang", "id").first()
    assert found.leaf == found.subroot == found.root and found.path == []
