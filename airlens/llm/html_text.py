"""Main text of web pages by tag-path ratios.

A page is read into text blocks, each with the path of tags above it. Per path
the text length and the punctuation are summed and divided by its number of
blocks: article paragraphs share a path with much text and punctuation per
block, menus and notices have paths with little. The two ratios are smoothed
over neighbouring blocks, fused by their product and compared with a threshold
that follows the page's own spread. The blocks above it show which elements
hold the article. All text of these elements, the headings before them and what
stands between them is kept in page order.

Menus, headers, footers, sidebars, form controls, scripts and styles are known
by tag and never count. Forms, and elements whose role, class or id speaks of
adverts, menus, comments and the like, count only if they turn out to wrap the
article: without them less than half of the page's high-ratio text would be left.

Null and empty pages, and pages without text, give the empty text. Pages may be
cut off or malformed anywhere. Repeated rows are extracted like any others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
#: Elements whose text is never main text, wherever they stand.
DROPPED = frozenset(
    "head title script style noscript template nav footer aside button select textarea option iframe object "
    "svg canvas audio video dialog menu".split()
)
#: Words of a class, id or role that mark elements without main text, unless they wrap the article.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar complementary footer contentinfo cookie cookies consent gdpr notice "
    "notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social related "
    "recommended comment comments disqus reply replies respond responses widget search pagination pager skip".split()
)
#: Those of them that name long texts beside the article. Such an element wraps the article only if it
#: holds nearly all high-ratio text.
BESIDE_WORDS = frozenset(
    "comment comments disqus reply replies respond responses related recommended cookie cookies consent gdpr".split()
)
NEARLY_ALL = 0.9
#: Words that say where or how an element stands. ``comment-list`` is a list of comments, but
#: ``notice-period`` may be any paragraph: each word of a name has to be from here or from above.
LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons center col column container content desktop "
    "entry fixed form group header holder icon icons inner item items left link links list main media mobile module "
    "outer page panel post posts results right row section side site slot sticky thread title top unit view wrap "
    "wrapper zone".split()
)
#: A new element of the first kind ends an open one of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
PUNCTUATION = re.compile(r"[.,;:!?…、。，]")
SPACES = re.compile(r"\s+")
HEADING = re.compile(r"h[1-6]")
#: What a page itself names its article.
NAMED = ("article", "main")
#: Open elements that a later tag may end, and the elements that such a tag does not reach out of.
ENDED_LATER = {"p": CONTAINERS, **dict.fromkeys(("li", "dt", "dd", "tr", "td", "th"), frozenset(("ul", "ol", "dl", "table")))}


def telling_words(names: str) -> frozenset[str]:
    """The words for elements without main text in names that consist of such and layout words."""
    found: set[str] = set()
    for name in names.lower().split():
        words = set(re.findall(r"[a-z]+", name))
        telling = words & DROPPED_WORDS
        if telling and all(w in LAYOUT_WORDS or (len(w) < 3 and w != "no") for w in words - telling):
            found |= telling
    return frozenset(found)


class _Element:
    """An open element; ``path`` numbers the tags above it, ``named`` says that it is in the page's article."""

    __slots__ = ("tag", "parent", "path", "depth", "named", "dropped", "marks", "open")

    def __init__(self, tag: str, parent: _Element | None, path: int, dropped: bool, mark: tuple[bool, int, str] | None = None):
        self.tag, self.parent, self.path, self.dropped = tag, parent, path, dropped
        self.depth = parent.depth + 1 if parent else 0
        self.named = tag in NAMED or bool(parent and parent.named)
        self.marks = parent.marks if parent else ()
        if mark and mark not in self.marks:
            self.marks += (mark,)
        self.open: dict[str, _Element] = parent.open if parent else {}
        if any(tag in ENDED_LATER[t] for t in self.open):
            self.open = {t: e for t, e in self.open.items() if tag not in ENDED_LATER[t]}
        if tag in ENDED_LATER and tag not in ENDED_LATER[tag]:
            self.open = {**self.open, tag: self}


class _Blocks(HTMLParser):
    """Collects blocks outside dropped elements: the element and its ``(marks, text)`` pieces.

    ``marks`` name the forms and class-marked elements around a piece: whether
    their words stand for text beside the article, their depth, and their path and words.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = _Element("", None, 0, False)
        self.paths: dict[tuple[int, str], int] = {}
        self.n_open: Counter[str] = Counter()
        self.blocks: list[tuple[_Element, list[tuple[tuple, str]]]] = []
        self.text: list[tuple[tuple, str]] = []

    def end_block(self) -> None:
        if any(not text.isspace() for _, text in self.text):
            owner = self.at
            while owner.tag in INLINE:
                owner = owner.parent
            self.blocks.append((owner, self.text))
        self.text = []

    def is_dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED or (tag == "header" and not self.at.named):
            return True
        if tag in ("html", "body", "article", "main") or not attrs:
            return False
        given = dict(attrs)
        return "hidden" in given or bool(re.search(r"display\s*:\s*none", given.get("style") or ""))

    def mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, int, str] | None:
        if tag in ("html", "body", "article", "main"):
            return None
        given = dict(attrs)
        words = telling_words(" ".join(given.get(k) or "" for k in ("class", "id", "role")))
        if not words and tag != "form":
            return None
        return not BESIDE_WORDS.isdisjoint(words), self.at.depth, f"{self.at.path}/{tag} {' '.join(sorted(words))}"

    def leave(self, element: _Element) -> None:
        """End ``element`` and all that is open inside it."""
        while self.at is not element.parent:
            self.n_open[self.at.tag] -= 1
            self.at = self.at.parent

    def close_open(self, tags: set[str]) -> None:
        """End the nearest open element of ``tags`` that a new element ends."""
        nearest = [self.at.open[tag] for tag in tags if tag in self.at.open]
        if nearest:
            self.leave(max(nearest, key=lambda e: e.depth))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(((), " "))
            return
        if tag not in INLINE:
            self.end_block()
            if tag not in VOID:
                self.close_open({"p"})
                if tag in CLOSES:
                    self.close_open(CLOSES[tag])
        if tag not in VOID:
            mark = self.mark(tag, attrs) if attrs or tag == "form" else None
            path = self.paths.setdefault((self.at.path, tag), len(self.paths) + 1)
            self.at = _Element(tag, self.at, path, self.at.dropped or self.is_dropped(tag, attrs), mark)
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.n_open[tag]:
            return  # a stray end tag
        element = self.at
        while element.tag != tag:
            if tag in INLINE and element.tag not in INLINE:
                return
            element = element.parent
        self.leave(element)

    def handle_data(self, data: str) -> None:
        if data and not self.at.dropped:
            self.text.append((self.at.marks, data))


def _without(blocks: list[tuple[_Element, list[tuple[tuple, str]]]], unwanted: set) -> list[tuple[_Element, str]]:
    """``(element, text)`` of the blocks that have text outside the ``unwanted`` marks."""
    texts = ("".join([text for marks, text in pieces if unwanted.isdisjoint(marks)]) for _, pieces in blocks)
    tidy = ((element, SPACES.sub(" ", text).strip()) for (element, _), text in zip(blocks, texts))
    return [(element, text) for element, text in tidy if text]


def _unwanted(blocks: list[tuple[_Element, list[tuple[tuple, str]]]]) -> set:
    """The marks that do not wrap the article, judged by where the high-ratio text lies."""
    unwanted = {mark for _, pieces in blocks for marks, _ in pieces for mark in marks}
    if not unwanted:
        return unwanted
    high = [blocks[i] for i in content_blocks(_without(blocks, set()))]
    if any(element.named for element, _ in _without(blocks, unwanted)):
        # the page names its article and shows it, so only text in such elements can belong to it
        high = [block for block in high if block[0].named]
    high = [(marks, len(text.strip())) for _, pieces in high for marks, text in pieces]

    def weights() -> tuple[int, dict]:
        held: dict[tuple, int] = {}
        for marks, size in high:
            for mark in marks:
                held[mark] = held.get(mark, 0) + size
        return sum(size for _, size in high), held

    total, held = weights()
    beside = {mark for mark in unwanted if mark[0] and held.get(mark, 0) < NEARLY_ALL * total}
    high = [(marks, size) for marks, size in high if beside.isdisjoint(marks)]
    total, held = weights()
    for mark in sorted(held, key=lambda m: (-held[m], m[1])):
        if 2 * sum(size for marks, size in high if unwanted.isdisjoint(marks)) >= total:
            break
        unwanted.discard(mark)
    return unwanted


def _smoothed(values: list[float]) -> list[float]:
    """Each value with a share of its neighbours in page order."""
    padded = [values[0], *values, values[-1]]
    return [0.25 * a + 0.5 * b + 0.25 * c for a, b, c in zip(padded, padded[1:], padded[2:])]


def content_blocks(blocks: list[tuple[_Element, str]]) -> list[int]:
    """Positions of the blocks whose path has a fused ratio above the page's threshold."""
    sums: dict[int, list[int]] = {}
    for element, text in blocks:
        own = sums.setdefault(element.path, [0, 0, 0])
        own[0] += len(text)
        own[1] += len(PUNCTUATION.findall(text))
        own[2] += 1
    length = _smoothed([sums[e.path][0] / sums[e.path][2] for e, _ in blocks])
    marks = _smoothed([sums[e.path][1] / sums[e.path][2] for e, _ in blocks])
    fused = [a * (1 + b) for a, b in zip(length, marks)]
    mean = sum(fused) / len(fused)
    spread = math.sqrt(sum((f - mean) ** 2 for f in fused) / len(fused))
    threshold = min(spread, mean)
    return [i for i, f in enumerate(fused) if f >= threshold]


def _article(blocks: list[tuple[_Element, str]], chosen: list[int], share: float = 0.8) -> _Element:
    """The smallest container that holds at least ``share`` of the chosen text."""
    weight: dict[_Element, int] = {}
    for i in chosen:
        element, text = blocks[i]
        weight[element] = weight.get(element, 0) + len(text)
        while element.parent and element.parent not in weight:
            element = element.parent
            weight[element] = 0
    total = sum(weight.values())
    for element in sorted(weight, key=lambda e: -e.depth):
        if element.parent:
            weight[element.parent] += weight[element]
    holders = [e for e, w in weight.items() if w >= share * total and (e.tag in CONTAINERS or not e.parent)]
    named = [e for e in holders if e.tag in NAMED]
    return max(named or holders, key=lambda e: e.depth)


def _extent(blocks: list[tuple[_Element, str]], chosen: list[int]) -> tuple[int, int]:
    """Start and end of the page's part with all ``chosen`` blocks, their containers and headings.

    Most of the chosen text has one container. Chosen blocks outside it bring
    the largest element around them that does not also hold that container.
    """
    around, root = set(), _article(blocks, chosen)
    element = root
    while element:
        around.add(element)
        element = element.parent

    known: dict[_Element, _Element] = {element: element for element in around}

    def branch(element: _Element) -> _Element:
        passed = []
        while element not in known:
            passed.append(element)
            if element.parent in around:
                known[element] = root if element.parent is root else element
            else:
                element = element.parent
        known.update(dict.fromkeys(passed, known[element]))
        return known[element]

    branches = [branch(element) for element, _ in blocks]
    whole = {branches[i] for i in chosen if branches[i] not in around} | {root}
    picked = set(chosen)
    kept = [i for i, own in enumerate(branches) if own in whole or i in picked]
    start = kept[0]
    if not HEADING.fullmatch(blocks[start][0].tag):
        titles = [i for i in range(start) if blocks[i][0].tag == "h1"]
        start = titles[-1] if titles else start
        while start and HEADING.fullmatch(blocks[start - 1][0].tag):
            start -= 1
    return start, kept[-1] + 1


def main_text(html: str | None) -> str:
    """Blocks of the main text, joined by an empty line."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    if not parser.blocks:
        return ""
    # a page may carry a telling class on everything
    blocks = _without(parser.blocks, _unwanted(parser.blocks)) or _without(parser.blocks, set())
    start, end = _extent(blocks, content_blocks(blocks))
    return "\n\n".join(text for _, text in blocks[start:end])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    chosen = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col(html_col))
    return chosen.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
