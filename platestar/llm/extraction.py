"""Main text of web pages by scoring the element tree.

Paragraphs earn points for their length and commas and pass them on to the
elements around them; link density discounts what an element has collected.  The
best container is kept with those of its siblings that also hold text; inside an
article, so are the siblings of the elements around it.  Menus, adverts, forms, lists of
links and other furniture are left out wherever they stand.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platestar.llm.columns import others

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't page text; it ends at their own end tag only.
RAW = {name: re.compile(rf"</{name}\b", re.I) for name in ("script", "style", "textarea", "title", "iframe", "noframes", "xmp")}
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike "
    "strong sub sup time tt u var".split()
)
# Start tags that end an open element of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that may hold nothing but links inside of an article.
LISTS = frozenset("ul ol dl table div section".split())
HOLDERS = frozenset("ul ol dl table div section article main body td th".split())

FURNITURE = frozenset(
    "nav aside footer form menu dialog button select datalist noscript template svg canvas object audio video head".split()
)
ROLES = frozenset("navigation banner complementary contentinfo search dialog alertdialog alert menu menubar toolbar".split())
# Words in class and id names of page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "promotion related recommended recommendations share sharing sidebar social sponsor sponsored subscribe subscription "
    "toolbar widget".split()
)
MAIN_NAMES = frozenset("article body content entry main post story text".split())
# Furniture that may well hold more text than the article.
WORDY_NAMES = frozenset("comment comments consent cookie cookies disqus".split())
# Shorter pieces of text are labels rather than parts of a paragraph.
LEAST_PROSE = 25


class Element:
    """A node of the page: where its text runs from and to in the list of fragments, and its points."""

    __slots__ = ("tag", "parent", "first", "last", "furniture", "fixed", "points", "chars", "linked", "bonus", "wordy")

    def __init__(self, tag: str, parent: Element | None, first: int):
        self.tag, self.parent, self.first, self.last = tag, parent, first, -1
        self.furniture = self.fixed = self.wordy = False
        self.points = self.bonus = 0.0
        self.chars = self.linked = 0

    def judge(self, attributes: str, in_article: bool) -> None:
        """Decide from tag, role, class and id whether this is furniture."""
        if self.tag in ("html", "body", "article", "main"):
            self.bonus = 5.0 if self.tag in ("article", "main") else 0.0
            return
        self.fixed = self.furniture = self.tag in FURNITURE or (self.tag == "header" and not in_article)
        if not attributes or self.furniture:
            return
        names: set[str] = set()
        main = False
        for name, *values in _ATTRIBUTE.findall(attributes):
            value = "".join(values)
            if name in ("class", "id"):
                for part in value.split():
                    own = {w.lower() for w in _NAMES.findall(part)}
                    main = main or bool(own) and own <= MAIN_NAMES
                    names |= own
            elif name == "role" and value.lower() in ROLES or name == "hidden":
                self.fixed = self.furniture = True
            elif name == "style" and "display:none" in value.replace(" ", "").lower():
                self.fixed = self.furniture = True
        self.wordy = bool(names & WORDY_NAMES)
        if not main and (names & FURNITURE_NAMES or "header" in names and not in_article):
            self.furniture = True
        elif names & MAIN_NAMES:
            self.bonus = 2.0


def parse(html: str) -> tuple[list[Element], list[tuple[str, Element]]]:
    """Elements in page order, and the text fragments with the element around each.

    Blocks are set apart by fragments of one space.  Unclosed and stray tags are
    handled as browsers do in the common cases.
    """
    root = Element("html", None, 0)
    elements, fragments, stack = [root], [], [root]
    open_: dict[str, int] = {}
    articles, at = 0, 0

    def close(upto: int) -> None:
        nonlocal articles
        while len(stack) > upto:
            gone = stack.pop()
            gone.last = len(fragments)
            open_[gone.tag] -= 1
            articles -= gone.tag in ("article", "main")

    def close_nearest(tags: set[str], within: frozenset[str]) -> None:
        if any(open_.get(t) for t in tags):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in tags:
                    return close(i)
                if stack[i].tag in within:
                    return None
        return None

    while at < len(html):
        token = _TOKEN.search(html, at)
        upto = token.start() if token else len(html)
        if upto > at:
            fragments.append((unescape(html[at:upto]), stack[-1]))
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag not in INLINE:
            fragments.append((" ", stack[-1]))
        if token[1]:
            if open_.get(tag):
                close(max(i for i in range(len(stack)) if stack[i].tag == tag) if stack[-1].tag != tag else len(stack) - 1)
        elif tag in RAW:
            end = RAW[tag].search(html, at)
            at = end.start() if end else len(html)
        elif tag not in VOID and tag not in ("html", "body"):
            if tag not in INLINE:
                close_nearest({"p"}, HOLDERS)
            if tag in CLOSES:
                close_nearest(CLOSES[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
            new = Element(tag, stack[-1], len(fragments))
            new.judge(token[3], articles > 0)
            if tag in ("article", "main"):
                articles += 1
                around: Element | None = stack[-1]
                while around is not None and not around.fixed and around.furniture:
                    around.furniture, around = False, around.parent
            if not token[3].endswith("/") or tag not in ("svg", "path"):
                open_[tag] = open_.get(tag, 0) + 1
                stack.append(new)
                elements.append(new)
    open_["html"] = 1
    close(0)
    return elements, fragments


def _score(elements: list[Element], fragments: list[tuple[str, Element]]) -> None:
    """Pass the points of every paragraph to the elements around it, and furniture to those inside."""
    for e in elements:
        e.furniture = e.furniture or (e.parent is not None and e.parent.furniture)
    blocks: dict[int, list] = {}
    for text, e in fragments:
        if e.furniture or text == " ":
            continue
        n, link = len(text.strip()), False
        while e.tag in INLINE and e.parent is not None:
            link, e = link or e.tag == "a", e.parent
        block = blocks.setdefault(id(e), [e, 0, 0, 0])
        block[1] += n
        block[2] += n * link
        block[3] += sum(map(text.count, ",،、，"))
    for e, n, linked, commas in blocks.values():
        if n:
            e.chars += n
            e.linked += linked
            points = (1 + commas + min(n / 100, 3)) * (1 - linked / n)
            up: Element | None = e if e.tag in HOLDERS or e.parent is None else e.parent
            for share in (1, 0.5, 0.25):
                if up is not None:
                    up.points += points * share
                    up = up.parent
    for e in reversed(elements):  # children stand after their parents
        if e.parent is not None:
            e.parent.chars += e.chars
            e.parent.linked += e.linked


def _free_wrappers(elements: list[Element], fragments: list[tuple[str, Element]]) -> None:
    """Take forms and furniture by name for plain containers where they hold most of the page's prose.

    Pages whose article stands outside of furniture are left as they are.
    """
    hidden: set[int] = set()
    for e in elements:
        if e.furniture or id(e.parent) in hidden:
            hidden.add(id(e))
        elif e.tag in ("article", "main") and any(t.strip() for t, _ in fragments[e.first : e.last]):
            return
    prose: dict[int, int] = {}
    total = 0
    left_out: set[int] = set()
    for e in elements:
        if id(e.parent) in left_out or e.tag == "a" or e.wordy and e.furniture or e.fixed and e.tag != "form":
            left_out.add(id(e))
    for text, e in fragments:
        n = len(text.strip())
        if n >= LEAST_PROSE and id(e) not in left_out:
            total += n
            prose[id(e)] = prose.get(id(e), 0) + n
    for e in reversed(elements):  # children stand after their parents
        own = prose.get(id(e), 0)
        if e.parent is not None and own:
            prose[id(e.parent)] = prose.get(id(e.parent), 0) + own
        if e.furniture and 2 * own > total:
            e.furniture = e.fixed = False


def _worth(e: Element) -> float:
    return (e.points + e.bonus * (e.points > 0)) * (1 - e.linked / max(e.chars, 1))


def main_text(html: str | None) -> str:
    """The main text of a page with single spaces; empty for a null page or one without text."""
    if not html:
        return ""
    elements, fragments = parse(html)
    _free_wrappers(elements, fragments)
    text = _best_text(elements, fragments)
    if not text:  # all of it stands in elements that only their names make furniture
        elements, fragments = parse(html)
        for e in elements:
            e.furniture = e.fixed
        text = _best_text(elements, fragments)
    return text


def _article_around(e: Element) -> Element | None:
    """The outermost article or main element around an element."""
    found, around = None, e.parent
    while around is not None:
        found = around if around.tag in ("article", "main") else found
        around = around.parent
    return found


def _best_text(elements: list[Element], fragments: list[tuple[str, Element]]) -> str:
    """The text of the best container and of the siblings that belong to it."""
    _score(elements, fragments)
    best = max((e for e in elements if not e.furniture), key=_worth, default=elements[0])
    for e in elements:  # lists of links inside the text, such as "more stories"
        if e.tag in LISTS and 2 * e.linked > e.chars and e is not best:
            e.furniture = True
        e.furniture = e.furniture or (e.parent is not None and e.parent is not best and e.parent.furniture)
    kept, level = [best], best
    article = _article_around(best)
    if best.tag == "article":  # a page may be made of several
        kept += [e for e in elements if e.tag == "article" and e.parent is best.parent and e is not best and not e.furniture]
    elif best.tag != "main":
        least = _worth(best) / 5
        while level.parent is not None:
            for e in elements:
                if e.parent is level.parent and e is not level and not e.furniture and e.chars and 4 * e.linked < e.chars:
                    # Inside an article everything counts that isn't mostly links.
                    if article or _worth(e) >= least or e.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"):
                        kept.append(e)
            level = level.parent
            if article is None or level is article:
                break
    kept.sort(key=lambda e: e.first)
    text = " ".join("".join(t for t, e in fragments[k.first : k.last] if not e.furniture) for k in kept)
    return " ".join(text.split())


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without its html, with the main ``text`` and its length ``n_chars`` in code points.

    A null or empty page gives an empty text.  Repeated rows give equal texts, an
    empty table an empty result, and existing columns ``text`` and ``n_chars`` are replaced.
    """
    rest = [F.col(f"`{c}`") for c in others(pages, (html, "text", "n_chars"))]
    found = pages.select(*rest, F.arrow_udf(_main_texts, "string")(F.col(html)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
