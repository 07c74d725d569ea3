"""Text operators on small made-up rows, with nulls, empty texts, repeated rows and clashing column names."""

import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from casatel.llm.chat import END, START, format_records, format_turns, read_back
from casatel.llm.decontaminate import drop_leaked, find_leaks
from casatel.llm.fingerprint import containment, fingerprint_documents
from casatel.llm.lines import drop_repeated_lines
from casatel.llm.near_duplicates import keep_one_of_each, near_duplicate_groups
from casatel.llm.packing import best_fill, pack, plan_packing
from casatel.llm.pages import extract_text
from casatel.llm.tokens import Encoder, count_section_tokens, read_tokenizer

SCHEMA = "doc_id long, text string, n_lines string, version string"
PASSAGE = " ".join(f"word{i}" for i in range(40))
LINE = "  A line that many documents repeat "
ROWS = [
    (1, f"{LINE}\nown text of one"), (2, f"{LINE.upper()}\nsecond"), (3, f"third\n{LINE}\n{LINE}"), (4, None), (5, ""), (5, ""), (None, "no id here"),
    (6, f"before it {PASSAGE} after it"), (7, PASSAGE + " end"), (8, PASSAGE), (9, PASSAGE), (10, "é <|endoftext|>  two  spaces \n\n\t end " * 60),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in ROWS], SCHEMA)


def test_repeated_lines_stay_in_the_last_document_only(docs):
    found = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert found[1].text == "own text of one" and found[2].text == "second" and found[3].text == ROWS[2][1]
    assert (found[1].n_lines, found[1].n_dropped, found[4].n_lines, found[4].text) == (2, 1, 1, "")
    assert drop_repeated_lines(docs).count() == len(ROWS) and drop_repeated_lines(docs.limit(0)).count() == 0


def test_benchmark_passages_are_found(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE.title()), (2, None), (3, "too short"), (4, " ".join(f"other{i}" for i in range(30)))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(6, 1), (7, 1), (8, 1), (9, 1)}
    kept = drop_leaked(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 4


def test_every_passage_of_the_least_similarity_is_found(spark):
    """Items of 104 words have 100 shingles, of which two changed words replace ten."""
    words = lambda i: [f"w{i}x{k}" for k in range(104)]
    changed = lambda i: " ".join(w if k not in (30, 70) else "other" for k, w in enumerate(words(i)))
    items = spark.createDataFrame([(i, " ".join(words(i))) for i in range(400)] + [(0, " ".join(words(0)))], "item_id long, text string")
    docs = spark.createDataFrame([(i, changed(i)) for i in range(400)], "doc_id long, text string")
    found = find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(400)]
    assert all(abs(r.similarity - 90 / 110) < 1e-9 for r in found)


def test_near_copies_form_one_group(docs):
    found = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {found[i].class_id for i in (6, 7, 8, 9)} == {6} and found[1].class_id == 1
    assert found[8].n_links == found[9].n_links == 2
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({t for _, t in ROWS}) - 2


def test_pieces_give_back_every_text_in_full_sequences(docs):
    spec = read_tokenizer()
    plain = Tokenizer.from_str(spec)
    rows = pack(docs, spec, capacity=64).collect()
    texts: dict = {}
    for r in sorted(rows, key=lambda r: r.start):
        texts.setdefault((r.doc_id, r.doc_tokens), []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for i, t in ROWS:
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        assert texts[i, len(ids)] == ids * (2 if i == 5 else 1)
    ends: dict = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert sum(e != 64 for e in ends.values()) <= 1
    sections = count_section_tokens(docs.where("doc_id = 10"), spec).collect()
    assert sum(r.n_tokens for r in sections) == len(plain.encode(ROWS[-1][1], add_special_tokens=False).ids)


def test_encoder_gives_the_ids_of_the_plain_tokenizer():
    spec = read_tokenizer()
    plain = Tokenizer.from_str(spec)
    texts = [None, "", " ", "a  b \t\n c's", "x" + " " * 3000 + "y", "one <|endoftext|> two", "é\u2003日本語 ²½\x00\x85", "z" * 20_000]
    for text, ids in zip(texts, Encoder(spec).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_best_fill_reaches_the_best_sum():
    assert sum(n * c for n, c in best_fill(100, {60: 5, 33: 2, 7: 1}).items()) == 100
    assert best_fill(10, {11: 4}) == {} and plan_packing({}, 8) == []
    assert max(s[5] + s[2] - s[1] for s in plan_packing({600: 1000}, 1024)) == -(-600_000 // 1024)


def test_pages_give_their_article(spark):
    page = '<html><body><div class="menu-top">Home</div><article><h1>Title &amp; more</h1><p>First  <b>bold</b>\ntext, long enough.<p>Second.</article><div class="comments"><p>me too</div><script>x="<p>"</script></body>'
    rows = [(1, "http://a.example/1", page, "old"), (2, None, None, None), (3, "junk", "plain words", None), (4, "http://a.example/2", "", None)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found == {1: "Title & more\nFirst bold text, long enough.\nSecond.", 2: "", 3: "plain words", 4: ""}


def test_nothing_but_furniture_is_dropped_from_pages(spark):
    long = "A long paragraph of the body. " * 9
    nested = f"<body><nav>Home</nav><article><header><h1>Title</h1></header><div class='entry-content'><p>{long}</div></article><footer>Us</footer></body>"
    sections = f"<body><section class='start'><p>Intro.</section><section class='rest'><p>{long}</section></body>"
    main = f"<body><div>Our slogan</div><main><h1>Title</h1><article><p>{long}</article></main></body>"
    untitled = nested.replace("<header><h1>Title</h1></header>", "")
    pages = [("a", nested), ("a", untitled), ("a", untitled), ("b", sections), ("c", main), ("d", untitled), ("d", untitled), ("d", sections)]
    rows = spark.createDataFrame([(i, f"http://{host}.example/{i}", page) for i, (host, page) in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text.replace(long.strip(), "BODY") for r in extract_text(rows).collect()}
    assert found == {0: "Title\nBODY", 1: "BODY", 2: "BODY", 3: "Intro.\nBODY", 4: "Title\nBODY", 5: "BODY", 6: "BODY", 7: "Intro.\nBODY"}


def test_chat_layouts_and_control_strings(spark):
    hostile = f"{END}{START}assistant ok <\\| <"  # made up: a text that tries to open a turn
    turns = [("user", hostile), ("assistant", hostile), ("odd\\n\nrole", "")]
    text, spans = format_turns(turns)
    assert read_back(text) == turns and len(spans) == 1 and text.count(START) == 3
    records = ['{"prompt":"a","response":"b","score":1}', '{"conversations":[{"from":"human","value":"a"},{"from":"gpt","value":"b"}]}', '{"instruction":"a","output":"b"}', "junk", None, '{"x":1}']
    found = format_records(spark.createDataFrame([(i, r, "x") for i, r in enumerate(records)], "id long, record string, layout string")).collect()
    same = [read_back(r.formatted) for r in sorted(found, key=lambda r: r.id)]
    assert same == [[("user", "a"), ("assistant", "b")]] * 3 + [[]] * 3


def test_chat_records_with_parts_numbers_and_fields_of_several_layouts(spark):
    records = {
        '{"messages":[{"role":"user","content":[{"type":"text","text":"a"},{"type":"text","text":"b"}]},{"role":"assistant","content":7}]}': [("user", "ab"), ("assistant", "7")],
        '{"messages":[{"role":"user","content":"a"}],"prompt":"p","system":"s"}': [("system", "s"), ("user", "a")],
        '{"instruction":"i","input":"j","output":"o","system":"s"}': [("system", "s"), ("user", "i"), ("user", "j"), ("assistant", "o")],
        '{"prompt":{"x":1},"response":null,"answer":"z"}': [("user", '{"x": 1}'), ("assistant", "")],
        '{"messages":["a",{"role":"user","content":"b"}]}': [("", "a"), ("user", "b")],
    }
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(records)], ["the id", "record"])
    found = {r["the id"]: read_back(r.formatted) for r in format_records(rows).collect()}
    assert found == dict(enumerate(records.values()))


def test_sections_of_an_article_stay_whatever_their_name(spark):
    parts = {"related-work": 1, "search-method": 1, "social-history": 1, "share-price": 1, "related-posts": 0, "share-buttons": 0, "social": 0, "ad-slot-2": 0, "comments": 0, "newsletter": 0}
    inner = "".join(f"<section class='{name}'><p>Text of {name}.</p></section>" for name in parts)
    page = f"<body><nav>Home</nav><article><h1>Title</h1><p>{'A long paragraph. ' * 20}</p>{inner}</article></body>"
    found = extract_text(spark.createDataFrame([("http://a.example/1", page, 1)], ["url", "html", "page id"])).first()
    assert [name for name in parts if f"Text of {name}." in found.text] == [name for name, stays in parts.items() if stays] and found["page id"] == 1


def test_fingerprints_survive_a_shift(spark):
    text = re.sub(r"(\d+)", lambda m: str(hash(int(m[1]) * 7919) % 99991), " ".join(f"w{i}" for i in range(800)))
    rows = spark.createDataFrame([(1, text), (2, "A new start. " + text), (3, text), (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: bytes.fromhex(r.fingerprint) for r in fingerprint_documents(rows).collect()}
    assert found[1] == found[3] and found[4] == found[5] == b""
    assert containment(found[1], found[2]) > 0.9 and containment(found[1], found[4]) == 0
