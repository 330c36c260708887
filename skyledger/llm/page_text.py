"""The main text of web pages, without what their site repeats around it.

Every container element of a page is hashed with all that it holds. Spark counts on how many
pages of a host each hash occurs; subtrees that recur on several of them are the site's template
and are cut out of its pages. Each page is joined with those of its own subtrees that recur, so
a host may have any number of pages and templates. Elements whose name or class says that they are no main text
are cut out as well, so that a host with a single page is also clean.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.url_filter import host_of
from skyledger.llm.words import text_slices
from skyledger.tables import table_path

#: A subtree is template if it is on this many pages of its host that differ in their main text.
MIN_PAGES = 5

#: What is open at the page's end, a quotation or a tag, ends there. So no tag is read twice.
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+"""
#: A comment, an element whose content is no markup, a declaration, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|textarea|noscript|template|iframe|svg|title)\b{_ATTRIBUTES}(?:>|\Z)"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<[!?][^>]*+(?:>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(
    r"""([^\s=/>"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?""")

CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form ul ol dl table "
    "figure details dialog fieldset menu select button".split())
#: Elements that begin and end a block of text without holding others.
BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr address figcaption summary "
    "thead tbody tfoot legend option center".split())
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element is ended by a tag only if none of these was opened in it since.
BOUNDS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "option": ("select",),
          "p": ("table", "td", "th", "caption", "button"),
          **dict.fromkeys("tr td th thead tbody tfoot caption".split(), ("table",))}
#: What else a start tag ends. These elements need no end tag.
ENDS = {name: ("p",) for name in (BLOCKS | CONTAINERS) - {"button", "select", "option"}} | {
    "li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "option": ("option",),
    "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th", "caption"),
    **dict.fromkeys(("thead", "tbody", "tfoot"),
                    ("thead", "tbody", "tfoot", "tr", "td", "th", "caption"))}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt".split())
CONTENT = frozenset(["article", "main"])
NOT_CONTENT = frozenset("head nav header footer aside form menu dialog select button".split())
#: Words in an element's class, id or role that tell the same, if the whole name is made of
#: them and of :data:`PLAIN_WORDS`. So ``site-footer`` counts, and ``no-sidebar`` doesn't.
NOT_CONTENT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc header masthead "
    "footer sidebar aside complementary contentinfo search form newsletter subscribe signup login "
    "cookie cookies consent gdpr notice notices alert popup modal overlay disclaimer share sharing "
    "social related recommended comment comments commentlist replies reply respond disqus".split())
PLAIN_WORDS = frozenset(
    "site page post posts area list item box block section wrapper wrap container inner outer "
    "widget bar button buttons link links top bottom left right body thread".split())
#: Of these, words that name a part of the page on a container, but not on a row, a paragraph
#: or some words: the header of a table, the form of a word, a menu's name, a search term.
ONLY_CONTAINERS = frozenset("header form menu search".split())


@dataclass
class Element:
    """A container or an unwanted element: where it begins and ends in the page, and what it is.

    ``above`` is the number of the element around it, -1 if there is none.
    """

    name: str
    above: int
    start: int
    end: int = -1
    inside_content: bool = False
    unwanted: bool = False
    unwanted_name: bool = False
    holds_content: bool = False


@dataclass
class Page:
    """A page's elements, and its pieces of text with the block and element of each."""

    source: str
    elements: list[Element] = field(default_factory=list)
    pieces: list[tuple[int, str, int]] = field(default_factory=list)
    #: The open tags, each with the number of the element that it is or is in.
    _open: list[tuple[str, int]] = field(default_factory=lambda: [("", -1)], repr=False)
    #: Where tags of each name stand in ``_open``; under "", all that aren't within a line.
    _places: dict[str, list[int]] = field(default_factory=lambda: defaultdict(list), repr=False)

    def __post_init__(self) -> None:
        block, at = 0, 0
        for tag in MARKUP.finditer(self.source):
            if tag.start() > at:
                self.pieces.append((block, self.source[at:tag.start()], self._open[-1][1]))
            at = tag.end()
            name = (tag["name"] or "").lower()
            if name == "br":
                self.pieces.append((block, " ", self._open[-1][1]))
            elif name in BLOCKS or name in CONTAINERS:
                block += 1
            if tag["end"]:
                self._end(name, at)
            elif name and name not in VOID:
                for other in ENDS.get(name, ()):
                    self._end(other, tag.start())
                self._start(name, tag)
        if at < len(self.source):
            self.pieces.append((block, self.source[at:], self._open[-1][1]))
        self._end_from(1, len(self.source))
        self._inherit()
        self._judge_names()
        self._inherit()
        for e in reversed(self.elements):
            if e.above >= 0 and (e.holds_content or e.name in CONTENT and not e.unwanted):
                self.elements[e.above].holds_content = True

    def _inherit(self) -> None:
        for e in self.elements:
            if e.above >= 0:
                e.inside_content |= self.elements[e.above].inside_content
                e.unwanted |= self.elements[e.above].unwanted

    def _judge_names(self) -> None:
        """Let names decide, but never on the main article, what is around it, or on a container
        with most of the text.

        An ``article`` or ``main`` isn't unwanted for its own name, only inside something that is.
        """
        if not any(e.unwanted_name for e in self.elements):
            return
        sizes = self._summed(p for p in self.pieces if p[2] < 0 or not self.elements[p[2]].unwanted)
        spared = max((i for i, e in enumerate(self.elements) if e.name in CONTENT),
                     key=lambda i: sizes[i], default=-1)
        around = set()
        while spared >= 0:
            around.add(spared)
            spared = self.elements[spared].above
        for i, e in enumerate(self.elements):
            if e.unwanted_name and e.name not in CONTENT and i not in around \
                    and (e.name not in CONTAINERS or 2 * sizes[i] <= sizes[-1]):
                e.unwanted = True

    def _summed(self, pieces: Iterable[tuple[int, str, int]]) -> list[int]:
        """Characters of the pieces in each element, and in the page at the end."""
        sizes = [0] * (len(self.elements) + 1)
        for _, piece, i in pieces:
            sizes[i] += len(piece)
        for i in range(len(self.elements) - 1, -1, -1):  # inner ones come after outer
            sizes[self.elements[i].above] += sizes[i]
        return sizes

    def _start(self, name: str, tag: re.Match) -> None:
        number = self._open[-1][1]
        unwanted, named = name in NOT_CONTENT, self._named_unwanted(name, tag)
        if unwanted or named or name in CONTAINERS:
            self.elements.append(Element(name, number, tag.start(), inside_content=name in CONTENT,
                                         unwanted=unwanted, unwanted_name=named))
            number = len(self.elements) - 1
        self._places[name].append(len(self._open))
        if name in BLOCKS or name in CONTAINERS:
            self._places[""].append(len(self._open))
        self._open.append((name, number))

    def _named_unwanted(self, name: str, tag: re.Match) -> bool:
        if not tag["attributes"] or name in ("html", "body"):
            return False
        unwanted = NOT_CONTENT_NAMES
        if name not in CONTAINERS:
            if self._places["pre"] or self._places["code"]:
                return False  # names of colours: a comment in a program is text
            unwanted = unwanted - ONLY_CONTAINERS
        # The id of a heading or of a few words is an address that repeats them.
        telling = ("class", "role") if name in HEADINGS or \
            name not in BLOCKS and name not in CONTAINERS else ("class", "role", "id")
        for attribute, value in ATTRIBUTE.findall(tag["attributes"]):
            if attribute.lower() in telling:
                for whole in value.strip("\"'").lower().split():
                    words = set(re.split(r"[^a-z]+", whole.rstrip("0123456789-_"))) - {""}
                    if words & unwanted and words <= unwanted | PLAIN_WORDS:
                        return True
        return False

    def _end(self, name: str, at: int) -> None:
        """End the innermost open element of that name, if there is one within its bounds."""
        places = self._places[name]
        if places:
            line = name not in BLOCKS and name not in CONTAINERS
            bounds = [self._places[b][-1] for b in ("",) * line or BOUNDS.get(name, ())
                      if self._places[b]]
            if places[-1] > max(bounds, default=0):
                self._end_from(places[-1] + 1, at)
                self._end_from(places[-1], at, ended=True)

    def _end_from(self, place: int, at: int, ended: bool = False) -> None:
        """End all open elements from that place on.

        Where an unwanted element ends isn't known if its end tag is missing. Its text stays.
        """
        while len(self._open) > place:
            name, number = self._open.pop()
            self._places[name].pop()
            if name in BLOCKS or name in CONTAINERS:
                self._places[""].pop()
            if number != self._open[-1][1]:
                self.elements[number].end = at
                if not ended and name not in CONTAINERS and name not in BOUNDS:
                    self.elements[number].unwanted = self.elements[number].unwanted_name = False

    def subtrees(self, sizes: list[int] | None = None) -> dict[int, int]:
        """The hash of each container that may be template, by its number.

        With the ``sizes`` of the main text in them, only those that hold some of it.
        """
        return {i: xxhash.xxh3_64_intdigest(self.source[e.start:e.end]) - (1 << 63)
                for i, e in enumerate(self.elements)
                if not e.holds_content and e.name in CONTAINERS
                and e.name not in ("html", "head", "body", *CONTENT)
                and (sizes is None or sizes[i])}

    def main_pieces(self) -> list[tuple[int, str, int]]:
        """What ``article`` and ``main`` elements hold, or the whole body if there are none."""
        content = any(e.inside_content and not e.unwanted for e in self.elements)
        return [p for p in self.pieces
                if not (p[2] >= 0 and self.elements[p[2]].unwanted)
                and (not content or p[2] >= 0 and self.elements[p[2]].inside_content)]

    def sizes(self) -> list[int]:
        """Characters of main text in each container, and in the page at the end."""
        return self._summed(self.main_pieces())

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """The main text without the subtrees in ``template``: one line for each block, white
        space within turned into one space.
        """
        kept = self.main_pieces()
        if template:
            recurring = {i for i, value in self.subtrees(self.sizes()).items() if value in template}
            cut = [False] * (len(self.elements) + 1)
            for i, element in enumerate(self.elements):
                cut[i] = cut[element.above] or i in recurring
            kept = [p for p in kept if not cut[p[2]]]
        blocks: dict[int, list[str]] = {}
        for block, piece, _ in kept:
            blocks.setdefault(block, []).append(html.unescape(piece))
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def _subtrees(pages: DataFrame, in_text: bool) -> DataFrame:
    """``host, page, subtree`` for each subtree of each page.

    ``page`` is a hash of the main text. If ``in_text``, it is the column of that name instead,
    and there are only the subtrees that can be cut out of the main text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            hosts, keys, hashes = [], [], []
            for host, key, source in zip(*(batch[c].to_pylist() for c in ("host", "page", "html"))):
                page = Page(source or "")
                own = set(page.subtrees(page.sizes() if in_text else None).values())
                if own and not in_text:
                    text = "".join(piece for _, piece, _ in page.main_pieces())
                    key = xxhash.xxh3_64_intdigest(text) - (1 << 63)
                hosts += [host] * len(own)
                keys += [key] * len(own)
                hashes += own
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(keys, pa.int64()),
                 pa.array(hashes, pa.int64())], names=["host", "page", "subtree"])

    return pages.select("host", "page", "html") \
        .mapInArrow(run, "host string, page long, subtree long")


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host, page, template``: the subtrees in a page's main text that recur on its host.

    ``pages`` has ``host, page, html``. Pages with the same main text count once, so that the
    parts of a page that is there under many addresses aren't taken for template.
    """
    recurring = stored(_subtrees(pages, in_text=False).distinct().groupBy("host", "subtree")
                       .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_pages)
                       .select("host", "subtree"), "recurring-subtrees")
    return _subtrees(pages, in_text=True).join(recurring, ["host", "subtree"]) \
        .groupBy("host", "page").agg(F.collect_set("subtree").alias("template"))


def main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``page_id, url, html``.

    Null and empty pages, and those without main text, have an empty text. Repeated rows are
    all returned.
    """
    # Equal pages of a host have the same templates, so a hash of the page is key enough.
    placed = pages.select("page_id", "url", "html", host_of().alias("host"),
                          F.xxhash64("html").alias("page"))
    templates = stored(site_templates(placed, min_pages), "site-templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [Page(source or "").text(frozenset(template or ())) for source, template in
                     zip(batch["html"].to_pylist(), batch["template"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    joined = placed.join(templates, ["host", "page"], "left") \
        .select("page_id", "url", "html", "template")
    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(table_path(root, "pages")))
