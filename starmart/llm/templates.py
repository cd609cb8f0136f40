"""Main text of web pages, found by deducing the template that a host's pages share.

Tokens of a page are its containers and its blocks of text, each told apart by
its path and by how many equal ones come before it.  A token's occurrence vector
says on which of the host's pages it is.  Tokens with equal vectors form a
class; a class on a large part of the pages that have the container around it is
part of the template, so classes nest by the containers' paths.  What the
template leaves open are slots, and the slots inside the article are the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import BROADCAST_ROWS, broadcast_if_small, slices
from starmart.session import saved, ship_code

#: Pages that a token of the template is on at least; fewer may agree by chance.
TEMPLATE_PAGES = 8

#: Kinds of tokens; the last says that a page marks its article.
CONTAINER, TEXT, ARTICLE = 0, 1, 2

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>", re.S)
#: Raw text, which runs to its closing tag or the end of the page.
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>|\Z", re.I) for name in ("script", "style", "textarea", "title")}
#: Other elements without text of the page, by the tags that can end them.
_EMBEDDED = {name: re.compile(rf"<(/?){name}(?=[\s/>])[^>]*>", re.I)
             for name in ("noscript", "template", "select", "svg", "iframe", "object", "button")}
#: A last slash that belongs to a value without quotes and closes nothing.
_VALUE_SLASH = re.compile(r"=[^\s\"']*/\Z")
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that hold others and whose path tells slots apart.
_CONTAINERS = {"html", "head", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form",
               "ul", "ol", "dl", "table", "menu", "dialog", "figure", "fieldset"}
#: Other elements that start a new block of text.
_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "blockquote", "pre",
           "hr", "figcaption", "address", "details", "summary", "center", "legend", "label", "option"}
#: Containers beside the main text, and names that such containers have.
_BESIDE = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}
_BESIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                 "comments", "cookie", "cookies", "consent", "disqus", "footer", "header", "login", "menu", "modal", "nav",
                 "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "respond", "share", "sharing",
                 "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words that join such names, as in ``comment-list``; with any other word, as in ``social-security``, a name means something else.
_NAME_ENDS = {"area", "bar", "block", "body", "box", "button", "buttons", "container", "content", "form", "group", "holder", "inner",
              "item", "items", "links", "list", "outer", "panel", "reader", "row", "section", "site", "slot", "text", "thread",
              "top", "unit", "user", "wrap", "wrapper"}
#: Containers whose own names say nothing about what they hold.
_WHOLE = {"html", "body", "main", "article"}


class _Element:
    """A container of a page."""

    __slots__ = ("name", "parent", "path", "article", "beside", "loose", "length", "linked")

    def __init__(self, name: str, parent: _Element | None, path: str, article: bool, beside: bool, loose: bool) -> None:
        self.name, self.parent, self.path, self.article = name, parent, path, article
        #: Whether it lies beside the main text, and whether that holds only while the article is elsewhere.
        self.beside, self.loose = beside, loose
        #: Characters of its own blocks, and those of them in links.
        self.length = self.linked = 0

    def in_article(self) -> bool:
        return ">article>" in f"{self.path}>"

    def is_link_list(self) -> bool:
        """Whether most of its text is links; an article's lists are text."""
        return not self.article and self.name not in _WHOLE and self.linked * 2 > self.length


def _beside_names(names: str) -> set[str]:
    """The names in a class, id or role that say its container lies beside the main text."""
    found: set[str] = set()
    for name in names.split():
        parts = set(re.split(r"[-_\d]+", name)) - {""}
        if parts <= _BESIDE_NAMES | _NAME_ENDS:
            found |= parts & _BESIDE_NAMES
    return found


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _settle(elements: list[_Element]) -> None:
    """Pass on to inner containers whether they lie beside the text; what holds the article does not."""
    def outer(element: _Element) -> Iterator[_Element]:
        while element.parent:
            element = element.parent
            yield element

    for kind in ("article", "main"):
        held = [[x for x in outer(e) if x.beside] for e in elements if e.name == kind]
        if held:
            # Teasers in a sidebar are articles too, so this is for pages without an article elsewhere.
            if all(held):
                for element in (x for around in held if all(x.loose for x in around) for x in around):
                    element.beside = False
            break
    for element in elements[1:]:
        element.beside = element.beside or element.parent.beside


def blocks(page: str | None) -> tuple[list[_Element], list[tuple[_Element, str]]]:
    """The containers of a page, and its blocks of text with the container of each."""
    root = _Element("", None, "", False, False, False)
    elements, path, found = [root], [root], []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    page = page or ""

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            found.append((path[-1], text))
            path[-1].length += len(text)
            path[-1].linked += min(linked, len(text))
        parts.clear()
        linked = 0

    while mark := _MARKUP.search(page, at):
        if mark.start() > at:
            parts.append(page[at:mark.start()])
            linked += in_link * (mark.start() - at)
        at = mark.end()
        name = (mark[2] or "").lower()
        empty = bool(name) and mark[3].endswith("/") and not _VALUE_SLASH.search(mark[3])
        if name == "a":
            in_link = not mark[1] and not empty
        elif name == "br":
            parts.append(" ")
        elif name in _RAW or name in _EMBEDDED:
            if mark[1] or empty:
                continue
            if name in _RAW:
                at = _RAW[name].search(page, at).end()
            # One that is followed by another before it ends was never closed.
            elif (end := _EMBEDDED[name].search(page, at)) and end[1]:
                at = end.end()
        elif name in _BLOCKS:
            flush()
        elif name in _CONTAINERS:
            flush()
            if mark[1]:
                depth = next((i for i in range(len(path) - 1, 0, -1) if path[i].name == name), None)
                if depth:
                    del path[depth:]
            elif not empty:
                above, own, kind = path[-1], set(), name
                if name not in _WHOLE:
                    for attribute, *value in _NAMES.findall(mark[3]):
                        names = "".join(value).lower()
                        own |= _beside_names(names)
                        # Ids and numbers often belong to one page only.
                        if attribute.lower() != "id":
                            kind += " " + re.sub(r"\d+", "", names)
                firm = name in _BESIDE
                if above.article:
                    # An article's own header holds its title.
                    own.discard("header")
                    firm = firm and name != "header"
                path.append(_Element(name, above, f"{above.path}>{kind}",
                                     above.article or name in ("article", "main"), firm or bool(own),
                                     not firm or name in ("form", "header")))
                elements.append(path[-1])
    if at < len(page):
        parts.append(page[at:])
    flush()
    _settle(elements)
    return elements, found


def _host(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def _tokens(host: str, page: str | None) -> tuple[list[tuple], list[tuple[_Element, str, int, int]]]:
    """A page's tokens, and its blocks beside no other: container, text, the container's token and the text's.

    A token is its name, the name of the container around it, its kind, and the
    characters of a container and those in links.  Names hold for one host.
    """
    elements, found = blocks(page)
    found = [x for x in found if not x[0].beside]
    if not found:
        return [], []
    before: Counter = Counter()

    def name(*role: str) -> int:
        before[role] += 1
        return _hash("\n".join((host, str(before[role]), *role)))

    def first(element: _Element) -> int:
        if element.path not in firsts:
            firsts[element.path] = _hash("\n".join((host, "1", element.path)))
        return firsts[element.path]

    firsts: dict[str, int] = {}
    named, tokens = {}, []
    for element in elements:
        around = element.parent or element
        if element is around or not around.beside:
            named[element] = name(element.path)
            links = (element.length, element.linked) if element.is_link_list() else (element.length, 0)
            tokens.append((named[element], first(around), CONTAINER, *links))
    texts = [(where, text, named[where], name(where.path, text)) for where, text in found]
    tokens += [(token, first(where), TEXT, 0, 0) for where, _, _, token in texts]
    if any(where.article for where, _ in found):
        tokens.append((_hash(f"{host}\narticle"), first(elements[0]), ARTICLE, 0, 0))
    return tokens, texts


def _page_tokens(pages: DataFrame) -> DataFrame:
    """The tokens of every page (HOST, HTML, KEY): PAGE names its main text, so that copies count as one page."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for host, page, key in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                found, texts = _tokens(host, page)
                main = [text for where, text, _, _ in texts if where.article] or [text for _, text, _, _ in texts]
                content = _hash("\n".join((host, *main)))
                rows += [(key, content, *token) for token in found]
            if rows:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)],
                                      ["KEY", "PAGE", "TOKEN", "AROUND", "KIND", "LENGTH", "LINKED"])

    return pages.select("HOST", "HTML", "KEY").mapInArrow(
        tokens, "KEY long, PAGE long, TOKEN long, AROUND long, KIND long, LENGTH long, LINKED long")


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The tokens (TOKEN) that extraction needs of all hosts' templates, from pages with HOST, HTML and KEY.

    They are the template's texts, its containers of which most is links, and a
    mark for hosts of which few pages mark their article.
    """
    once = _page_tokens(pages).groupBy("TOKEN", "PAGE").agg(*(F.max(c).alias(c) for c in ("AROUND", "KIND", "LENGTH", "LINKED")))
    # The sums of both halves of the pages' names stand for the occurrence vector.
    seen = once.groupBy("TOKEN").agg(
        F.count("*").alias("PAGES"), F.sum(F.col("PAGE").bitwiseAND(0xFFFFFFFF)).alias("LOW"),
        F.sum(F.shiftrightunsigned("PAGE", 32)).alias("HIGH"), F.max("AROUND").alias("AROUND"), F.max("KIND").alias("KIND"),
        F.sum("LENGTH").alias("LENGTH"), F.sum("LINKED").alias("LINKED"))
    whole_page = F.col("TOKEN") == F.col("AROUND")
    seen = saved(seen.where((F.col("PAGES") >= TEMPLATE_PAGES) | (F.col("KIND") == ARTICLE) | whole_page), "page-tokens")
    around = seen.where(F.col("KIND") == CONTAINER).select(F.col("TOKEN").alias("AROUND"), F.col("PAGES").alias("OF"))
    classes = (seen.where(F.col("PAGES") >= TEMPLATE_PAGES).groupBy("LOW", "HIGH").count()
               .where("count > 1").select("LOW", "HIGH", F.lit(True).alias("SHARED")))
    nested = (seen.where((F.col("KIND") != CONTAINER) | (F.col("LINKED") * 2 > F.col("LENGTH")))
              .join(broadcast_if_small(around), "AROUND").join(broadcast_if_small(classes), ["LOW", "HIGH"], "left"))
    large = F.col("PAGES") * 2 >= F.col("OF")
    return nested.where(F.when(F.col("KIND") == ARTICLE, ~large).otherwise(large & F.col("SHARED"))).select("TOKEN")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 broadcast_tokens: int = BROADCAST_ROWS) -> DataFrame:
    """The main text of every page: PAGE, URL and TEXT, its blocks joined by blank lines.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments
    are left out, as is what the host's template repeats outside marked articles.  Character references
    are decoded and white space inside a block is one space.  On hosts whose
    pages mark their article, only that counts, unless a page has none.  A
    null, empty or textless page gives an empty text; pages without a URL
    count as one host.  Templates of more than ``broadcast_tokens`` tokens are
    joined to the pages instead of being sent to every task.
    """
    spark = pages.sparkSession
    ship_code(spark)
    rows = pages.select(F.col(id_col).cast("long").alias("PAGE"), F.col(url_col).alias("URL"), F.col(html_col).alias("HTML"),
                        _host(url_col).alias("HOST")).withColumn("KEY", F.xxhash64("HOST", "HTML"))
    template = saved(deduce_templates(rows), "templates")
    sent = None
    if template.count() <= broadcast_tokens:
        sent = spark.sparkContext.broadcast(np.sort(template.toArrow().column(0).to_numpy()))
        rows = rows.withColumn("SKIP", F.lit(None).cast("array<long>"))
    else:
        # Each page gets only those of the template's tokens that it has.
        own = _page_tokens(rows).select("KEY", "TOKEN").join(template, "TOKEN", "left_semi")
        rows = rows.join(own.groupBy("KEY").agg(F.collect_set("TOKEN").alias("SKIP")), "KEY", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for page, host, skip in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                tokens, found = _tokens(host, page)
                if sent and tokens:
                    names = np.array([token[0] for token in tokens])
                    skip = names[np.searchsorted(sent.value, names) < np.searchsorted(sent.value, names, "right")].tolist()
                skip = set(skip or ())
                found = [(where.article, text) for where, text, container, token in found
                         if (token not in skip or where.in_article()) and not (container in skip and where.is_link_list())]
                if _hash(f"{host}\narticle") not in skip and any(article for article, _ in found):
                    found = [x for x in found if x[0]]
                texts.append("\n\n".join(text for _, text in found))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["PAGE", "URL", "TEXT"])

    return rows.select("PAGE", "URL", "HTML", "HOST", "SKIP").mapInArrow(extract, "PAGE long, URL string, TEXT string")
