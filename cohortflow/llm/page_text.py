"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree of their containers. A container
is told from others by its path of tags and classes. Two entropies make its
importance: how its layout varies between pages, and how its text does. Menus,
notices and adverts look and read alike on many pages, so their importance is
low, and they are removed from every page of the host. A text counts for the
innermost container around it, so a branch goes as a whole only if everything
in it is unimportant.

Marks in a page are hints beside that: a page is read from its marked article
if that holds most of what is left. The importance of a part that names itself
(``nav``, ``footer``, class ``sidebar``) sinks to its share of the page's text, so
it is left out, also on hosts with too few pages to compare, unless most of the
text or the article is in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.staging import staged

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr "
    # Formulas run on within their sentence.
    "math annotation annotation-xml semantics merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
    "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split()
)
#: Containers are the nodes of the style tree; other tags belong to the container around them.
CONTAINERS = frozenset("article body center div main section table td ul ol dl".split())
#: Tags whose content is no running text.
NO_TEXT = frozenset(
    "annotation annotation-xml audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
#: Parts of a page that are seldom its main text.
OTHER_PARTS = frozenset("aside dialog footer form head header menu nav".split())
ARTICLE = frozenset(["article", "main"])
#: Those that HTML sets apart from an article: beside one they go even if it is shorter.
BESIDE_ARTICLE = frozenset("aside dialog footer menu nav".split())
#: Words in a class, id or role that name such parts.
PART_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus dialog footer form header login masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted promotion related search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing about a part. Inside an article a name counts only if all its other
#: words are part names, so that ``share-buttons`` goes and ``social-history`` stays.
PLAIN_WORDS = frozenset(
    "area bar block body box button buttons container content footer form group header inner item items left link "
    "links list main media of outer panel post posts reader right row section slot thread top unit user widget "
    "wrap wrapper".split()
)
#: Names of a page's top that inside an article stand for its headline.
TOP_NAMES = frozenset("banner header masthead".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Branches seen on fewer pages of a host are not compared.
MIN_PAGES = 8
MIN_IMPORTANCE = 0.5
STYLE_WEIGHT = 0.9


class Block(NamedTuple):
    """One block of text, the innermost container around it, and whether an article holds it."""

    text: str
    branch: int
    in_article: bool


class Element(NamedTuple):
    """An open element: its container, its innermost named part, and the articles opened since that part."""

    tag: str
    branch: int
    no_text: bool
    in_article: bool
    part: int
    articles: tuple[int, ...]


class Page(HTMLParser):
    """Collects the text blocks of a page and the layout of its containers, less its unimportant named parts."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.layouts: dict[int, list[str]] = {0: []}
        self.open = [Element("", 0, False, False, 0, ())]
        self.n_open: Counter[str] = Counter()
        #: The pieces of text of the open block and of the blocks before it, each with its part.
        self.pieces: list[tuple[int, str]] = []
        self.found: list[tuple[list[tuple[int, str]], int, bool]] = []
        #: For each named part, the part around it and the characters in it; the first stands for the page.
        self.outer = [0]
        self.chars = [0]
        self.beside = [False]
        #: For each article, the part around it and its characters outside of named parts.
        self.article_part: list[int] = []
        self.article_chars: list[int] = []
        self.branch_parts: dict[int, set[int]] = {0: {0}}
        self.feed(html)
        self.close()
        self.end_block()
        stays = self.staying_parts()
        self.layouts = {b: tags for b, tags in self.layouts.items() if any(stays[part] for part in self.branch_parts[b])}
        texts = (" ".join("".join(text for part, text in pieces if stays[part]).split()) for pieces, *_ in self.found)
        self.blocks = [Block(text, *place) for text, (_, *place) in zip(texts, self.found, strict=True) if text]

    def end_block(self) -> None:
        if self.pieces:
            self.found.append((self.pieces, self.open[-1].branch, self.open[-1].in_article))
            self.pieces = []

    def staying_parts(self) -> list[bool]:
        """Whether each part counts: named ones do if the article or most of the page's text is in them."""
        for part in range(len(self.outer) - 1, 0, -1):
            self.chars[self.outer[part]] += self.chars[part]
        stays = [chars >= MIN_IMPORTANCE * self.chars[0] for chars in self.chars]
        if any(self.article_chars):
            stays = [stay and not beside for stay, beside in zip(stays, self.beside, strict=True)]
            part = self.article_part[self.article_chars.index(max(self.article_chars))]
            while part:
                stays[part] = True
                part = self.outer[part]
        for part in range(1, len(stays)):
            stays[part] = stays[part] and stays[self.outer[part]]
        return stays

    def is_named_part(self, tag: str, names: str, in_article: bool) -> bool:
        if tag in OTHER_PARTS and not (tag == "header" and in_article):
            return True
        if not names or tag in ("html", "body") or tag in ARTICLE:
            return False
        if not in_article:
            return not PART_NAMES.isdisjoint(w.lower() for w in NAME_WORD.findall(names))
        for name in names.split():
            words = {w.lower() for w in NAME_WORD.findall(name)} - TOP_NAMES
            if words & PART_NAMES and words <= PART_NAMES | PLAIN_WORDS:
                return True
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append((self.open[-1].part, " "))
        if tag not in INLINE:
            self.end_block()
        _, branch, no_text, in_article, part, articles = self.open[-1]
        if tag in VOID:
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        if tag not in INLINE:
            self.layouts[branch].append(tag)
        no_text = no_text or tag in NO_TEXT
        if not no_text:
            if self.is_named_part(tag, names, in_article):
                self.outer.append(part)
                self.chars.append(0)
                self.beside.append(tag in BESIDE_ARTICLE)
                part, articles = len(self.outer) - 1, ()
            if tag in ARTICLE:
                self.article_part.append(part)
                self.article_chars.append(0)
                in_article, articles = True, (*articles, len(self.article_part) - 1)
            if tag in CONTAINERS:
                key = f"{branch}/{tag}.{re.sub('[0-9]+', '', names)}"
                branch = xxhash.xxh64_intdigest(key.encode("utf-8", "surrogatepass")) >> 1
                self.layouts.setdefault(branch, [])
                self.branch_parts.setdefault(branch, set()).add(part)
        self.open.append(Element(tag, branch, no_text, in_article, part, articles))
        self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.n_open[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                if any(e.tag not in INLINE for e in self.open[depth:]):
                    self.end_block()
                self.n_open.subtract(e.tag for e in self.open[depth:])
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        here = self.open[-1]
        if not here.no_text:
            self.pieces.append((here.part, data))
            chars = len(data.strip())
            self.chars[here.part] += chars
            for article in here.articles:
                self.article_chars[article] += chars


def main_text(html: str, dropped: frozenset[int] = frozenset()) -> str:
    """The page's text blocks less the dropped branches; only those of its article if they are most of the rest.

    A page that consists of dropped branches alone is a near copy of others and keeps them.
    """
    blocks = Page(html).blocks
    left = [b for b in blocks if b.branch not in dropped] or blocks
    marked = [b for b in left if b.in_article]
    if 2 * sum(len(b.text) for b in marked) < sum(len(b.text) for b in left):
        marked = left
    return "\n\n".join(b.text for b in marked)


def hashed(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def page_trees(pages: DataFrame) -> DataFrame:
    """Rows ``(host, page, text_hash, branch, is_text, feature)``, one per row of ``pages`` (host, page, html).

    The last three are arrays of one length: the layout of each branch of the page and its texts, each once.
    """

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, key, html in zip(batch["host"], batch["page"], batch["html"], strict=True):
                page = Page(html)
                seen = {(branch, False, hashed(" ".join(tags))) for branch, tags in page.layouts.items()}
                seen.update((block.branch, True, hashed(block.text)) for block in page.blocks)
                text_hash = hashed("\n".join(b.text for b in page.blocks))
                rows.append((host, key, text_hash, *zip(*sorted(seen), strict=True)))
            yield pd.DataFrame(rows, columns=["host", "page", "text_hash", "branch", "is_text", "feature"])

    schema = "host string, page long, text_hash long, branch array<long>, is_text array<boolean>, feature array<long>"
    return pages.select("host", "page", "html").mapInPandas(trees, schema)


def style_events(trees: DataFrame) -> DataFrame:
    """Rows ``(host, branch, is_text, feature)`` of all pages; pages of a host with the same text count as one.

    Otherwise an article or error page under many addresses would look like a part that the site repeats.
    """
    tree = F.min(F.struct("branch", "is_text", "feature")).alias("tree")
    single = trees.groupBy("host", "text_hash").agg(tree).select("host", "tree.*")
    return single.select("host", F.inline(F.arrays_zip("branch", "is_text", "feature")))


def branch_importance(events: DataFrame) -> DataFrame:
    """Rows ``(host, branch, n_pages, importance)`` of the merged style trees.

    With m pages, l layouts and p the share of pages with a layout, the layout
    part is the entropy of p to the base m. The text part is one less the mean
    entropy to the base m with which each text is spread over pages. The text
    part weighs 0.9 to the power l: the more layouts, the less texts matter. The
    texts are leaves of the tree, and a branch is no less important than they are.
    """
    counts = events.groupBy("host", "branch", "is_text", "feature").agg(F.count("*").alias("n"))
    layout, text = ~F.col("is_text"), F.col("is_text")
    n, spread = F.col("n"), F.col("n") * F.log("n")
    sums = counts.groupBy("host", "branch").agg(
        F.sum(F.when(layout, n)).alias("n_pages"),
        F.count(F.when(layout, n)).alias("n_layouts"),
        F.sum(F.when(layout, spread)).alias("layout_spread"),
        F.coalesce(F.sum(F.when(text, spread)) / F.sum(F.when(text, n)), F.lit(0.0)).alias("text_spread"),
    )
    pages = F.log(F.greatest("n_pages", F.lit(2)))
    texts = F.pow(F.lit(STYLE_WEIGHT), "n_layouts")
    layout_part, text_part = 1 - F.col("layout_spread") / F.col("n_pages") / pages, 1 - F.col("text_spread") / pages
    importance = F.greatest((1 - texts) * layout_part + texts * text_part, text_part)
    return sums.select("host", "branch", "n_pages", importance.alias("importance"))


def with_dropped(rows: DataFrame, trees: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` (host, page and others) with those of their branches in ``trees`` that ``dropped`` (host, branch) holds.

    Each page gets only its own branches, so neither the pages nor the branches
    of a host are ever gathered in one place.
    """
    own = trees.select("host", "page", F.explode(F.array_distinct("branch")).alias("branch")).join(dropped, ["host", "branch"])
    # Rows that share a page key on one host may share their branches too: what goes from one goes from all.
    lists = staged(own.groupBy("host", "page").agg(F.collect_set("branch").alias("dropped")))
    return rows.join(lists, ["host", "page"], "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """Rows ``(page_id, url, text, n_chars)``, one per row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space and blocks are joined by an
    empty line. A null or empty html gives an empty text. Very long pages are
    read whole, one at a time. Pages without a readable host are compared with
    each other.
    """
    html = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    key = F.xxhash64("page_id", "url").alias("page")
    rows = pages.select("page_id", "url", host.alias("host"), key, html.alias("html"))
    trees = staged(page_trees(rows))
    unimportant = (F.col("n_pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE)
    dropped = staged(branch_importance(style_events(trees)).where(unimportant & (F.col("branch") != 0)).select("host", "branch"))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                main_text(html, frozenset(() if drop is None else drop))
                for html, drop in zip(batch["html"], batch["dropped"], strict=True)
            ]
            yield pd.DataFrame(
                {"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": found, "n_chars": map(len, found)}
            )

    listed = with_dropped(rows, trees, dropped).select("page_id", "url", "html", "dropped")
    return listed.mapInPandas(texts, "page_id long, url string, text string, n_chars long")
