"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is cut into blocks of text. What the markup says about each block (its
elements, class names, links and length) gives a cost for calling it content
and one for calling it boilerplate; blocks that follow each other or share a
parent cost something when they get different labels. The cheapest labelling of
all blocks is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import by_text
from marquee.sources.catalogue import Catalogue

#: Elements whose text is never shown as text, or is typed or chosen by the reader.
HIDDEN = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object", "canvas", "select", "textarea", "button", "datalist"}
#: Elements that can stand in a head. Any other ends it, with or without </head>.
IN_HEAD = {"head", "title", "base", "link", "meta", "style", "script", "noscript", "template", "basefont", "bgsound", "noframes"}
#: Elements that stay within a line of text. All others end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: What an opening tag ends when it is still open: <p>one<p>two.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Controls that hold no blocks of text. Such a block ends them, with or without their end tag.
CONTROLS = {"button", "select", "textarea", "datalist"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_BLOCKS = HEADINGS | {"p", "blockquote", "pre", "figcaption"}
NO_CONTROL = TEXT_BLOCKS | set("body article main section nav header footer aside table ul ol dl form".split())

#: Costs of content (positive) and of boilerplate (negative) by enclosing element.
ELEMENTS = {"article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "menu": -9.0, "header": -5.0, "address": -2.0, "dialog": -9.0}
NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|sidebar|side|widget|menu|nav\w*|breadcrumbs?"
    r"|header|masthead|footer|comments?|replies|reply|respond|discussion|disqus|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|pagination|pager|toolbar|tags)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Names that tell what else a layout has or how it is, not what the element is.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:(?:has|with|without)[_-]\S+|no[_-](?!comments)\S+|\S+[_-](?:open|closed|enabled|disabled))(?!\S)", re.IGNORECASE)
#: Names of what stands beside an article and may be made of articles itself. Other names can be those of a wrapper around the page.
BESIDE_NAMES = re.compile(r"(?:^|[\s_-])(ads?|advert\w*|sponsor\w*|comments?|replies|reply|respond|discussion|disqus|related|recommended)(?=$|[\s_-])", re.IGNORECASE)
#: A heading or paragraph is boilerplate by itself only when a whole name says so: "share", not "share-prices".
WHOLE_NAMES = re.compile(r"(?<!\S)(ads?|advert\w*|sponsored|promo|cookies?|notice|share|sharing|breadcrumbs?|pagination|newsletter|copyright)(?!\S)", re.IGNORECASE)
BODY_NAMES = re.compile(r"(?:^|[\s_-])(article|content|entry|post|story|body|main|text)(?=$|[\s_-])", re.IGNORECASE)
ROLES = {"navigation": -9.0, "banner": -9.0, "contentinfo": -9.0, "complementary": -9.0, "search": -9.0, "dialog": -9.0, "main": 3.0, "article": 4.0}
NAMED, NAMED_BODY, HEADING, FOLLOWS, SIBLING = -9.0, 1.5, 0.5, 0.6, 0.4
#: For every block of a page that doesn't mark its content: a short paragraph outweighs the boilerplate beside it.
UNMARKED = 2.5


class Element(NamedTuple):
    """An open element. ``named`` adds up the penalties for names inside the innermost article, ``outer`` those around it."""

    tag: str
    number: int = 0
    score: float = 0.0
    named: float = 0.0
    outer: float = 0.0
    article: int = 0
    heading: bool = False


class Block(NamedTuple):
    """A block of text, the share of it in links, the element around it, and the number of the innermost form it is in."""

    text: str
    linked: float
    heading: bool
    parent: int
    within: Element
    form: int

    @property
    def score(self) -> float:
        return self.within.score + self.within.named + self.within.outer

    @property
    def running(self) -> float:
        """Characters outside links, if nothing marks the block as boilerplate."""
        return len(self.text) * (1 - self.linked) if self.score >= 0 else 0.0


class Blocks(HTMLParser):
    """The text blocks of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.times: Counter[str] = Counter()
        self.hidden: list[str] = []
        self.in_head = ""
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.links = self.labels = self.elements = 0
        self.form = 0
        self.around_form = {0: 0}
        self.around_article: dict[int, int] = {}

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            parent = self.open[-2].number if len(self.open) > 1 else 0
            self.blocks.append(Block(text, min(self.linked / len(text), 1.0), self.open[-1].heading, parent, self.open[-1], self.form))
        self.parts, self.linked = [], 0

    def close_to(self, tag: str, until: tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag`` and what is open in it, unless an element of ``until`` is in between."""
        if not self.times[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.times.subtract(x.tag for x in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in until:
                return

    def stays_in_head(self, tag: str) -> bool:
        """Whether ``tag`` opens inside the open head; noscript and template may hold any element but the body."""
        if self.in_head in ("noscript", "template"):
            return tag != "body"
        if tag in IN_HEAD and tag in HIDDEN and tag != "head":
            self.in_head = tag
        return tag in IN_HEAD

    def handle_starttag(self, tag, attrs):
        if self.hidden == ["head"]:
            if self.stays_in_head(tag):
                return
            self.hidden, self.in_head = [], ""
        if tag in NO_CONTROL and CONTROLS.issuperset(self.hidden):
            self.hidden = []
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.append(tag)
            return
        if tag in HIDDEN:
            if tag not in ("script", "style", "template", "noscript", "svg"):
                self.end_block()
            self.hidden.append(tag)
        elif tag in INLINE:
            self.links += tag == "a"
            self.labels += tag == "label"
            if tag == "br":
                self.parts.append(" ")
        else:
            self.end_block()
            self.close_to("p", ("td", "th", "li", "div", "section", "article", "aside", "blockquote"))
            for other in ENDS.get(tag, ()):
                self.close_to(other, ("table", "ul", "ol", "dl", "select"))
            if tag in VOID:
                return
            if tag == "form":
                self.elements += 1
                self.around_form[self.elements] = self.form
                self.form = self.elements
                return
            values = {k: v or "" for k, v in attrs}
            names = f"{values.get('class', '')} {values.get('id', '')}"
            _, _, score, named, outer, article, heading = self.open[-1]
            self.elements += 1
            if tag in ("article", "main") or values.get("role") in ("article", "main"):
                named, outer, article = 0.0, outer + named, self.elements
                self.around_article[article] = self.form
            score += ELEMENTS.get(tag, 0.0) + ROLES.get(values.get("role", ""), 0.0)
            if tag in TEXT_BLOCKS:
                named += NAMED * bool(WHOLE_NAMES.search(names))
            elif tag not in ("html", "body", "article", "main"):
                own = LAYOUT_NAMES.sub(" ", names)
                if BESIDE_NAMES.search(own):
                    score += NAMED
                elif NAMES.search(own):
                    named += NAMED
                elif BODY_NAMES.search(names):
                    score += NAMED_BODY
            if "hidden" in values or values.get("aria-hidden") == "true":
                named += NAMED
            self.times[tag] += 1
            self.open.append(Element(tag, self.elements, score, named, outer, article, heading or tag in HEADINGS))

    def handle_endtag(self, tag):
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
                self.in_head = ""
            elif tag == self.in_head:
                self.in_head = ""
        elif tag == "a":
            self.links = max(self.links - 1, 0)
        elif tag == "label":
            self.labels = max(self.labels - 1, 0)
        elif tag == "form":
            self.end_block()
            self.form = self.around_form[self.form]
        elif tag not in INLINE:
            self.end_block()
            self.close_to(tag)

    def handle_data(self, data):
        if self.hidden == ["head"] and not self.in_head and data.strip():
            self.hidden = []
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(" ".join(data.split())) if self.links or (self.form and self.labels) else 0


def without_forms(page: Blocks) -> list[Block]:
    """The page's blocks without what is in forms to fill in.

    A form around an article, or around most of the running text of a page, is a
    plain container and stays. Forms are numbered as they open, so one inside
    another has the higher number.
    """
    total, inside, around = sum(b.running for b in page.blocks), defaultdict(float), {0}
    for b in page.blocks:
        if not b.within.article:
            inside[b.form] += b.running
        elif b.within.score > 0:
            around.add(page.around_article[b.within.article])
    for form in sorted(page.around_form, reverse=True)[:-1]:
        outer = page.around_form[form]
        inside[outer] += inside[form]
        if form in around:
            around.add(outer)
    plain = {0}
    for form in sorted(page.around_form)[1:]:
        if page.around_form[form] in plain and (form in around or 2 * inside[form] > total):
            plain.add(form)
    return [b for b in page.blocks if b.form in plain]


def scores(blocks: list[Block]) -> list[float]:
    """What the markup around each block says for content, the share of a block's length aside.

    When every article lies in something named like boilerplate, that is the
    page's layout: the articles with the fewest such names around them are
    relieved of the penalty, unless more text stands free elsewhere. A page
    that doesn't mark its content has only free text, so that counts however
    short its blocks are.
    """
    articles = [b for b in blocks if b.within.article and b.within.score > 0]
    wrapped = max((b.within.outer for b in articles), default=0.0)
    if wrapped and sum(len(b.text) for b in articles if b.within.outer == wrapped) < sum(b.running for b in blocks):
        wrapped = 0.0
    marked = sum(b.running for b in blocks if b.score > 0)
    unmarked = 0.0 if articles or 2 * marked >= sum(b.running for b in blocks) else UNMARKED
    return [b.score - (wrapped if b.within.article else 0.0) + unmarked - 1.0 for b in blocks]


def min_cut(costs: list[float], edges: dict[int, dict[int, float]]) -> list[bool]:
    """The labels that cost least: ``costs[i]`` is saved when i is True, an edge costs its weight when its ends differ.

    A node whose own cost outweighs all its edges has its label in every best
    answer; fixing it adds its edges to its neighbours' costs. That settles most
    pages. Maximum flow labels the nodes that remain.
    """
    costs, label = list(costs), [None] * len(costs)
    left = {i: dict(edges.get(i, {})) for i in range(len(costs))}
    waiting = deque(left)
    while waiting:
        i = waiting.popleft()
        if i not in left or abs(costs[i]) < sum(left[i].values()):
            continue
        label[i] = costs[i] > 0
        for j, weight in left.pop(i).items():
            del left[j][i]
            costs[j] += weight if label[i] else -weight
            waiting.append(j)
    if left:
        source, sink = -1, -2
        room: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
        for i, near in left.items():
            room[i].update(near)
            a, b = (source, i) if costs[i] > 0 else (i, sink)
            room[a][b] += abs(costs[i])
            room[b][a] += 0.0
        while True:
            came, queue = {source: source}, deque([source])
            while queue and sink not in came:
                i = queue.popleft()
                for j, free in room[i].items():
                    if free > 1e-9 and j not in came:
                        came[j] = i
                        queue.append(j)
            if sink not in came:
                break
            path, at = [], sink
            while at != source:
                path.append((came[at], at))
                at = came[at]
            flow = min(room[i][j] for i, j in path)
            for i, j in path:
                room[i][j] -= flow
                room[j][i] += flow
        for i in left:
            label[i] = i in came
    return label


def main_text(html: str | None) -> str:
    """The content blocks of a page, white space within each as one space, joined by two line feeds."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = without_forms(parser)
    costs, edges, last = [], defaultdict(dict), {}
    for i, ((text, linked, heading, parent, _, _), score) in enumerate(zip(blocks, scores(blocks), strict=True)):
        length = min(len(text) * (1 - linked), 400) / 200
        costs.append(score + length - 4.0 * linked + HEADING * heading)
        for j, weight in ((i - 1, FOLLOWS), (last.get(parent, -1), SIBLING)):
            if j >= 0:
                edges[i][j] = edges[j][i] = edges[i].get(j, 0.0) + weight
        last[parent] = i
    kept = min_cut(costs, edges)
    return "\n\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of each row of ``pages`` (page_id, url, html).

    A NULL or empty page has the empty text, and so has a page without content.
    Rows with equal or missing ids are pages of their own.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text(batches, "html"):
            texts = pa.array([main_text(x) for x in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(read, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    return extract(Catalogue(spark, root).raw("pages")).withColumn("n_chars", F.length("text").cast("bigint"))
