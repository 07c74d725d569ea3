"""Main text of web pages, found by what the pages of a host have in common.

Each page names the container that holds all of its running text outside page furniture,
as a path of tags and classes without numbers. Spark counts these votes per host. Each page
is then extracted from the path with the most votes on its host; a page that has running
text elsewhere uses its own container, so that none is lost."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casatel.llm.storage import stored

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>"""
    r"|<[!?/][^>]*+>",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
# Elements that hold others: they make the path of a text.
_CONTAINERS = set("body main article section div nav header footer aside form ul ol dl table tbody thead tr td th figure fieldset center details dialog menu blockquote".split())
_BLOCKS = _CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd pre hr figcaption summary address legend caption title head html".split())
_VOID = {"hr"}
_LEFT_OUT = set("nav footer aside form menu head dialog fieldset button label title".split())
_CHROME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|adsense|sponsor(?:ed|s)?|promos?|promotions?|banners?|nav|navbar|navigation|menus?|breadcrumbs?"
    r"|sidebars?|footer|header|masthead|topbar|toolbar|cookies?|consent|gdpr|notices?|alerts?|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|search"
    r"|share|sharing|social|related|recommended|widgets?|pagination|pager|copyright|disclaimer|complementary|contentinfo|toc)(?:$|[\s_-])", re.I)
_REMARKS = re.compile(r"(?:^|[\s_-])(?:comments?|comment-?list|respond|replies|disqus|discussion|reactions)(?:$|[\s_-])", re.I)
_CONTENT = re.compile(r"(?:^|[\s_-])(?:article|content|main|post|entry|story|body|text)(?:$|[\s_-])", re.I)

# Words that furniture's names are made of beside the ones above. Inside an article, any other word speaks for content.
_PARTS = set(
    "area bar block body bottom box btn button buttons col column container content count div end entry form footer header hidden icon icons inline inner items js label left"
    " link links list main mobile outer page post posts articles stories right row section site slot small sticky top unit widget wide wrap wrapper".split()
)

Block = tuple[tuple[str, ...], str, int]


def _only_furniture(names: str) -> bool:
    """Whether a name with a word for furniture has no other word that could name a part of an article."""
    named = [n for n in names.split() if _CHROME.search(n)]
    return any(all(_CHROME.fullmatch(w) or w in _PARTS or w.isdigit() for w in re.split(r"[_-]+", n) if w) for n in named)


def _left_out(tag: str, names: str, attributes: dict[str, str], in_article: bool) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    if tag == "html" or tag == "body":
        return False
    if _REMARKS.search(names) or tag in _LEFT_OUT:
        return True
    if tag in ("main", "article") or tag in ("header", "h1") and in_article:
        return False
    if in_article:
        return tag == "header" or _only_furniture(names) and not _CONTENT.fullmatch(names)
    return tag == "header" or bool(_CHROME.search(names)) and not _CONTENT.search(names)


def blocks_of(page: str) -> Iterator[Block]:
    """The page's text blocks in order: container path, text, and how many of its characters are links. Chrome is left out."""
    stack: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    linked, in_link, leaf_out, at = 0, False, False, 0

    def flush() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not leaf_out and not (stack and stack[-1][2]):
            yield tuple(s[1] for s in stack), text, min(linked, len(text))
        parts.clear()

    for m in _TAG.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in ("br", "wbr", "img"):
            parts.append(" " if tag == "br" else "")
        elif tag == "a":
            in_link = not m[2]
        elif tag in _BLOCKS:
            yield from flush()
            linked, leaf_out = 0, False
            if m[2]:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if depth is not None:
                    del stack[depth:]
                continue
            attributes = {a[1].lower(): (a[2] or a[3] or a[4] or "").lower() for a in _ATTRIBUTE.finditer(m[4] or "")} if m[4] else {}
            names = " ".join(attributes[k] for k in ("class", "id", "role") if k in attributes)
            out = bool(stack and stack[-1][2]) or _left_out(tag, names, attributes, any(s[0] in ("article", "main") for s in stack))
            if tag in _CONTAINERS or tag == "head":
                if tag == "body":
                    stack.clear()
                    out = False
                label = ".".join([tag, *sorted(re.sub(r"\d+", "", attributes.get("class", "")).split())])
                stack.append((tag, label, out))
            elif tag not in _VOID:
                leaf_out = out
    if at < len(page):
        parts.append(page[at:].partition("<")[0] if page[at:].lstrip().startswith("<") else page[at:])
    yield from flush()


def best_path(blocks: list[Block]) -> tuple[str, ...] | None:
    """The outermost article or main around all of the page's running text (text without links), or else the deepest container around it.

    If more than half of it is in a `main` element, the rest counts as furniture, as that element stands for all content of a page."""
    running = [(path, len(text) - 2 * linked) for path, text, linked in blocks if len(text) > 2 * linked]
    tags = {path: [label.partition(".")[0] for label in path] for path, _ in running}
    if 2 * sum(n for path, n in running if "main" in tags[path]) > sum(n for _, n in running):
        running = [(path, n) for path, n in running if "main" in tags[path]]
    if not running:
        return None
    shared = tuple(commonprefix([path for path, _ in running]))
    depth = next((i for i, tag in enumerate(tags[running[0][0]][: len(shared)], 1) if tag in ("article", "main")), len(shared))
    return shared[:depth]


def text_under(blocks: list[Block], path: tuple[str, ...]) -> str:
    """The blocks under the path, one per line, or under the page's own best path if that is not inside."""
    own = best_path(blocks)
    inside = any(b[0][: len(path)] == path for b in blocks) if own is None else own[: len(path)] == path
    chosen = path if path and inside else own or ()
    return "\n".join(b[1] for b in blocks if b[0][: len(chosen)] == chosen)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`pages` with the main text in a column `text` (which replaces an extra column of that name).

    A null or empty page, and one without text, gives an empty text. Pages without a host vote together.
    Rows that repeat a page are each extracted."""
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for name, page in zip(batch.column("host").to_pylist(), batch.column("page").to_pylist(), strict=True):
                if path := best_path(list(blocks_of(page or ""))):
                    counts[name, "\n".join(path)] += 1
            yield pa.record_batch({
                "host": pa.array([h for h, _ in counts], pa.string()), "path": pa.array([p for _, p in counts], pa.string()),
                "pages": pa.array(list(counts.values()), pa.int64()),
            })

    counted = pages.select(host.alias("host"), F.col(html_col).alias("page")).mapInArrow(votes, "host string, path string, pages long")
    counted = counted.groupBy("host", "path").agg(F.sum("pages").alias("pages"))
    winners = stored(counted.groupBy("host").agg(F.max_by("path", F.struct("pages", "path")).alias("path")), "host-paths")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                text_under(list(blocks_of(page or "")), tuple((path or "").split("\n")) if path else ())
                for page, path in zip(batch.column("page").to_pylist(), batch.column("path").to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rest = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(F.struct(*rest).alias("row"), F.col(html_col).alias("page"), host.alias("host")).join(winners, "host", "left").select("row", "page", "path")
    return rows.mapInArrow(extracted, StructType([rows.schema["row"], StructField("text", StringType())])).select("row.*", "text")
