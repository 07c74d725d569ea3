"""Text operators against plain searches of everything, on texts made up from a few random parts."""

import random
import string
from collections import Counter

from tokenizers import Tokenizer

from casatel.llm.decontaminate import find_leaks
from casatel.llm.lines import WHITE_SPACE, drop_repeated_lines
from casatel.llm.near_duplicates import near_duplicate_groups
from casatel.llm.tokens import count_section_tokens, read_tokenizer

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS = "doc_id long, text string"


def shingles(text: str, size: int = 5) -> Counter:
    words = text.translate(FOLD).split()
    return Counter(tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1))))


def likeness(a: Counter, b: Counter) -> float:
    return (a & b).total() / max((a | b).total(), 1)


def test_kept_lines_equal_a_plain_count(spark):
    rng = random.Random(1)
    pool = [rng.choice(["", " ", "\t"]) + rng.choice(["É a line of some length", "é a line of some length", "A LINE OF SOME LENGTH", "a line of some length", "nineteen characters", "twenty characters ok", ""])
            + rng.choice(["", " \r", " "]) for _ in range(40)] + [f"a line of its own number {i}" for i in range(40)]
    texts: dict = {i: "\n".join(rng.choices(pool, k=rng.randint(1, 8))) for i in range(60)} | {60: None, 61: "", 62: "\n\n"}
    key = lambda line: line.strip(WHITE_SPACE).translate(FOLD)
    holders: dict = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    gone = lambda i, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != i
    expected = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not gone(i, line)]
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    found = drop_repeated_lines(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == expected
    assert sum(dropped for _, dropped, _ in expected.values()) > 20


def test_groups_and_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = {}
    for base in range(12):
        words = [f"b{base}w{rng.randrange(500)}" for _ in range(rng.choice([8, 60, 300]))]
        for _ in range(6):
            cut = rng.randint(0, len(words) // 7)
            texts[len(texts)] = " ".join(words[cut:] + [f"n{rng.randrange(9)}" for _ in range(rng.randint(0, 3))]).replace("b1", rng.choice(["b1", "B1"]))
    texts |= {len(texts): texts[3], len(texts) + 1: None, len(texts) + 2: "", len(texts) + 3: "two words"}
    sets = {i: Counter(set(shingles(t or ""))) for i, t in texts.items()}
    near = {i: {j for j in texts if texts[j] != texts[i] and sets[i] and sets[j] and likeness(sets[i], sets[j]) >= 0.8 - 1e-9} for i in texts}
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min([group[i], *(group[j] for j in texts if j in near[i] or texts[j] == texts[i])]) for i in texts}
    expected = {i: (group[i], len({texts[j] for j in near[i]})) for i in texts}
    found = near_duplicate_groups(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == expected
    assert 12 < len(set(group.values())) < len(texts) - 20


def test_leaks_equal_a_search_of_all_windows(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    items = {i: " ".join(word() for _ in range(rng.choice([5, 12, 40, 90]))) for i in range(15)}
    texts = {}
    for i in range(60):
        passage = rng.choice(list(items.values())).split()
        for _ in range(rng.randint(0, 3)):
            passage[rng.randrange(len(passage))] = word()
        texts[i] = " ".join([word() for _ in range(rng.randint(0, 30))] + passage + [word() for _ in range(rng.randint(0, 30))]).upper()
    expected = {}
    for i, text in texts.items():
        words = text.split()
        for j, item in items.items():
            size, wanted = len(item.split()), shingles(item)
            best = max(likeness(shingles(" ".join(words[at : at + size])), wanted) for at in range(max(len(words) - 4, 1)))
            if best >= 0.8:
                expected[i, j] = round(best, 9)
    found = find_leaks(spark.createDataFrame(list(texts.items()), DOCS), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == expected
    assert 20 < len(expected) < 60


def test_section_tokens_equal_a_walk_over_the_tokens(spark):
    rng, spec = random.Random(4), read_tokenizer()
    plain = Tokenizer.from_str(spec)
    texts = {i: "".join(rng.choices(["\n", "\n\n\n", " \n ", "word", " another", "  ", "\t", "123", "!?"], k=rng.randint(0, 60))) for i in range(40)}
    expected = {}
    for i, text in texts.items():
        section_of = [text.count("\n", 0, at) for at in range(len(text))]
        expected |= {(i, k): 0 for k in range(text.count("\n") + 1)}
        at = 0
        for token in plain.encode(text, add_special_tokens=False).ids:
            size = len(plain.decode([token], skip_special_tokens=False))
            held = Counter(section_of[at : at + size])
            expected[i, min(held, key=lambda k: (-held[k], k))] += 1
            at += size
        assert at == len(text)
    found = count_section_tokens(spark.createDataFrame(list(texts.items()), DOCS), spec).collect()
    assert {(r.doc_id, r.section): r.n_tokens for r in found} == expected
