"""The main text of web pages, by tree scoring.

Menus, forms, adverts and the like are cut out by tag, role and class. Every
remaining block of text then earns points for its length and commas and passes
them to the containers around it, in full to the nearest and less to each
further one; a container's points are discounted by the share of its text that
is links. The best container, and the siblings that continue it, are the article,
without the lists and containers in it that are nearly all links.

Headings are never cut out by class or id, which often repeat their words. Some
words name both parts of an article and parts of the page around it, such as
"discussion"; an element so named stays if it has a heading and is mostly text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ship_package
from tillroll.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article body div main section td".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html li nav ol p pre summary table tbody tfoot thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text is never part of an article.
DROPPED = frozenset(
    "annotation aside button canvas datalist dialog fieldset footer form head iframe input label menu nav noscript object option "
    "script select style svg template textarea title".split())
#: The same, told by an element's role.
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: And by a word of its class or id.
MARKS = frozenset(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs byline comment comments cookie cookies disqus "
    "footer gdpr masthead modal nav navbar newsletter pager pagination popup promo respond sidebar signup skip sponsored "
    "subscribe toolbar widget".split())
#: Words that name parts of articles as well.
UNSURE = frozenset(
    "banner consent disclaimer discussion menu navigation notice notices notification overlay promotion recommended related "
    "replies reply share sharing social sponsor tags".split())
#: Lists and containers of links: the share of their text that is links.
ALL_LINKS = 0.8
#: Start tags that end an open element of the first name, unless one of the others is open inside.
ENDED_BY = {"p": (BLOCKS, ()), "li": ({"li"}, ("ul", "ol")), "dt": ({"dt", "dd"}, ("dl",)), "dd": ({"dt", "dd"}, ("dl",)),
            "tr": ({"tr", "tbody", "tfoot"}, ("table",)), "td": ({"td", "th", "tr", "tbody", "tfoot"}, ("table",)),
            "th": ({"td", "th", "tr", "tbody", "tfoot"}, ("table",)), "option": ({"option", "optgroup"}, ("select",))}
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageTree(HTMLParser):
    """The elements of a page in document order, and its text in pieces that know their element and block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marked, self.unsure = ["html"], [0], [False], [False]
        self.dropped = [False]
        self.open = [0]
        self.pieces: list[tuple[int, int, str]] = []
        self.block = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            self.block += tag == "hr"
            return
        self._end_implied(tag)
        known = dict(attrs)
        names = {word.lower() for word in WORDS.findall(f"{known.get('class') or ''} {known.get('id') or ''}")}
        hidden = "hidden" in known or "display:none" in (known.get("style") or "").replace(" ", "").lower()
        named = tag not in HEADINGS and tag not in ("html", "body", "main")
        self.marked.append(named and (bool(names & MARKS) or (known.get("role") or "").lower() in ROLES))
        self.unsure.append(named and bool(names & UNSURE))
        self.dropped.append(tag in DROPPED or hidden)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags) - 1)
        self.block += tag in BLOCKS

    def _end_implied(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            enders, inside = ENDED_BY.get(name, ((), ()))
            if tag in enders:
                del self.open[depth:]
                self.block += 1
            elif name in CONTAINERS or any(name in stop for _, stop in ENDED_BY.values()):
                return

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                self.block += tag in BLOCKS
                return
            if tag not in BLOCKS and self.tags[self.open[depth]] in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] in ("td", "th"):
            data += " "
        self.pieces.append((self.open[-1], self.block, data))


def _link_shares(page: PageTree, link: list[bool]) -> list[float]:
    """The share of each element's text that is links."""
    n = len(page.tags)
    chars, linked = [0] * n, [0] * n
    for element, _, text in page.pieces:
        if not page.dropped[element]:
            size = len(text.strip())
            chars[element] += size
            linked[element] += size if link[element] else 0
    for i in range(n - 1, 0, -1):
        chars[page.parents[i]] += chars[i]
        linked[page.parents[i]] += linked[i]
    return [b / a if a else 0.0 for a, b in zip(chars, linked)]


def _kept_elements(page: PageTree, density: list[float]) -> list[bool]:
    """Which elements may hold article text: none that is dropped, marked or inside such a one.

    A marked element around the page's title or main part says something about the layout, and stays.
    """
    n = len(page.tags)
    layout = [tag in ("h1", "main") for tag in page.tags]
    headed = [tag in HEADINGS for tag in page.tags]
    for i in range(n - 1, 0, -1):
        layout[page.parents[i]] |= layout[i]
        headed[page.parents[i]] |= headed[i]
    marked = [page.marked[i] or page.unsure[i] and not (headed[i] and density[i] < 0.3) for i in range(n)]
    kept, header = [True] * n, [False] * n
    inside = [False] * n
    for i in range(1, n):
        up, tag = page.parents[i], page.tags[i]
        inside[i] = inside[up] or tag in ("article", "main")
        header[i] = header[up] or tag == "header"
        kept[i] = kept[up] and not page.dropped[i] and (layout[i] or not marked[i])
    in_heading = [False] * n
    for i in range(1, n):
        in_heading[i] = in_heading[page.parents[i]] or page.tags[i] in HEADINGS
    return [kept[i] and (not header[i] or (inside[i] and in_heading[i])) for i in range(n)]


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, joined by blank lines; empty if there is none."""
    page = PageTree(html)
    n, parents, tags = len(page.tags), page.parents, page.tags
    link, container = [False] * n, [0] * n
    for i in range(1, n):
        link[i] = link[parents[i]] or tags[i] == "a"
        container[i] = i if tags[i] in CONTAINERS else container[parents[i]]
    density = _link_shares(page, link)
    kept = _kept_elements(page, density)
    blocks: dict[int, tuple[int, list[str]]] = {}
    for element, block, text in page.pieces:
        if kept[element]:
            blocks.setdefault(block, (element, []))[1].append(text)
    points, texts = [0.0] * n, []
    for element, parts in blocks.values():
        text = " ".join("".join(parts).split())
        if not text:
            continue
        texts.append((element, text))
        earned, at, level = 1 + text.count(",") + min(len(text) / 100, 3), container[element], 1
        while True:
            points[at] += earned / level
            if not at or level > 5:
                break
            at, level = container[parents[at]], level + 1
    if not texts:
        return ""
    scores = [p * (1 - d) for p, d in zip(points, density)]
    best = max(range(n), key=lambda i: (scores[i], -i))
    chosen = [False] * n
    at = best
    while at and tags[at] not in ("article", "main"):
        at = parents[at]
    if at or not best:
        chosen[at] = True
    else:
        loose = tags[parents[best]] not in ("body", "html")
        for i in range(1, n):
            if parents[i] == parents[best]:
                chosen[i] = i == best or density[i] < 0.3 and (
                    loose or scores[i] >= 0.2 * scores[best] or tags[i] not in CONTAINERS)
    around = [False] * n
    at = best
    while at:
        around[at], at = True, parents[at]
    for i in range(1, n):
        links = density[i] > ALL_LINKS and not around[i] and (tags[i] in CONTAINERS or tags[i] in ("ul", "ol"))
        chosen[i] = (chosen[i] or chosen[parents[i]]) and not links
    return "\n\n".join(text for element, text in texts if chosen[element])


def extract(html: str) -> Column:
    """The main text of a column of pages; a null page gives an empty text."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) if page else "" for page in batch], dtype=object)

    return F.pandas_udf(texts, "string")(F.col(html))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    ship_package(spark)
    return read_table(spark, root, "pages").select("page_id", "url", extract("html").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("bigint"))
