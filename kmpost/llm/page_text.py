"""Main text of web pages by the ratios of their tag paths.

A page's text falls into blocks, each at the end of a path of elements from the root. Blocks of one kind share
their path, so lengths and punctuation are summed up for each path: articles have long, punctuated blocks outside
links; menus, notices and sidebars have not. Each path's ratios are smoothed with those of all paths that run through
the same elements, fused into one score, and elements whose score lies far below that of their best neighbour are cut off.
Elements that say what they are (navigation, forms, adverts, reader comments) are left out before.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# A comment, a declaration, or a tag with its attributes; a quote that never ends does not hide the tag's end.
MARKUP = re.compile(r"<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|</[^a-zA-Z][^>]*>|"
                    r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'>/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？؟،।]")
TOKENS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# Elements whose content is not text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes", "xmp"}
HIDDEN = {"head", "template", "svg", "math", "object", "audio", "video", "canvas", "select", "button", "datalist", "menu",
          "dialog"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that stand inside a line; all others start a block of their own.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that hold parts of a page.
CONTAINERS = {"html", "body", "div", "section", "article", "main", "center", "table", "tbody", "tr", "td", "ul", "ol", "dl",
              "form", "header", "hgroup"}
# An opening element ends these open ones, searched up to the nearest of the last set.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
        "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
TABLE_PARTS = {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"}
SCOPES = {"table", "td", "th", "caption", "html", "object", "template"}

# Elements and roles that never belong to an article.
APART = {"nav", "footer", "aside", "fieldset"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu",
         "menubar", "toolbar"}
# Words in a class or id that tell the same.
APART_WORDS = {"ad", "ads", "adsense", "advert", "advertisement", "advertising", "adverts", "banner", "breadcrumb",
               "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "login",
               "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pager",
               "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "respond", "share",
               "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "subscription",
               "toolbar", "widget", "widgets"}
# Words that name an article's own parts, whatever stands beside them, as in "content with sidebar".
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Elements that are cut off only as menus: a short list or table at the end of an article belongs to it.
LISTS = {"ul", "ol", "dl", "table"}
#: Elements nested deeper than this stand beside each other instead; their text is kept.
DEEPEST = 128
#: Part of the best neighbour's score below which an element is cut off.
CUT = 0.2
#: Share of text in links from which a list or element counts as a menu.
LINKED = 0.6


class Block(NamedTuple):
    """A run of text, the path of elements it stands in, its characters in links and its punctuation marks."""

    path: tuple[str, ...]
    text: str
    linked: int
    marks: int


def _attributes(written: str) -> dict[str, str]:
    return {name.lower(): unescape(a or b or c) for name, a, b, c in ATTRIBUTE.findall(written.rstrip("/>"))}


def _is_apart(tag: str, written: str, path: list[str]) -> bool:
    """Whether an element says that it is no part of an article."""
    in_article = any(name.split(".")[0] in ("article", "main") for name in path)
    if tag in APART or tag == "header" and not in_article:
        return True
    if written.strip("/> \n") == "" or tag in ("html", "body", "main"):
        return False
    attributes = _attributes(written)
    style = attributes.get("style", "").replace(" ", "").lower()
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in style:
        return True
    words = {w.lower() for key in ("class", "id") for w in TOKENS.findall(attributes.get(key, ""))}
    if "header" in words and not in_article and not words & ARTICLE_WORDS:
        return True
    found = words & APART_WORDS
    # A whole article may be named after its neighbours, but readers' comments are comments wherever they stand.
    return attributes.get("role") in ROLES or bool(found & {"comment", "comments", "disqus", "replies", "respond"}) or (
        bool(found) and tag != "article" and not words & ARTICLE_WORDS)


def page_blocks(html: str) -> list[tuple[Block, bool]]:
    """The blocks of a page in order, each with whether one of its elements is set apart from articles."""
    path, apart, found = [], [], []
    parts, linked, in_link, column, at, size = [], 0, False, 0, 0, len(html)

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            marks = len(PUNCTUATION.findall(text))
            found.append((Block(tuple(path), text, min(linked, len(text)), marks), any(apart)))
        parts.clear()
        linked = 0

    def close_to(depth: int) -> None:
        nonlocal in_link
        if any(name.split(".")[0] not in INLINE for name in path[depth:]):
            close_block()
            in_link = False
        del path[depth:], apart[depth:]

    def deepest(tags: set[str], until: set[str]) -> int | None:
        for depth in range(len(path) - 1, -1, -1):
            name = path[depth].split(".")[0]
            if name in tags:
                return depth
            if name in until:
                return None
        return None

    while at < size:
        match = MARKUP.search(html, at)
        text = html[at:match.start() if match else size]
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if not match:
            break
        at = match.end()
        closing, tag, written = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if tag == "a":
                in_link = False
            if tag in INLINE:
                depth = deepest({tag}, set())
                if depth is not None and all(n.split(".")[0] in INLINE for n in path[depth:]):
                    close_to(depth)
            elif tag == "p" or tag in VOID:
                close_block()
                if (depth := deepest({"p"}, SCOPES)) is not None and tag == "p":
                    close_to(depth)
            elif (depth := deepest({tag}, ({"table"} if tag in TABLE_PARTS else SCOPES) - {tag})) is not None:
                close_to(depth)
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = end.end() if end else size
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            close_block()
            if (depth := deepest({"p"}, SCOPES)) is not None:
                close_to(depth)
        if tag in ENDS and (depth := deepest(*ENDS[tag])) is not None:
            close_to(depth)
        if tag in VOID:
            continue
        in_link = in_link or tag == "a" and "href" in written.lower()
        named = tag
        if tag in CONTAINERS and (words := _attributes(written)):
            named = f"{tag}.{words.get('class', '') or words.get('id', '')}"
        if tag == "tr":
            column = 0
        elif tag in ("td", "th"):
            # Columns of a page laid out as a table differ only by their place.
            named, column = f"{named}.{column}", column + 1
        if len(path) >= DEEPEST:
            del path[-1], apart[-1]
        apart.append(tag in HIDDEN or _is_apart(tag, written, path))
        path.append(named)
    close_block()
    return found


class _Ratios:
    """Sums over all blocks below one path: blocks, characters in and outside links, punctuation."""

    __slots__ = ("blocks", "plain", "linked", "marks")

    def __init__(self):
        self.blocks = self.plain = self.linked = self.marks = 0

    def add(self, block: Block) -> None:
        self.blocks += 1
        self.plain += len(block.text) - block.linked
        self.linked += block.linked
        self.marks += block.marks

    def include(self, other: _Ratios) -> None:
        self.blocks += other.blocks
        self.plain += other.plain
        self.linked += other.linked
        self.marks += other.marks

    def score(self) -> float:
        """Length and punctuation of an average block, less the share of links."""
        if not self.plain:
            return 0.0
        length = self.plain / self.blocks
        return length * (1 + self.marks / self.blocks) * self.plain / (self.plain + self.linked)


def _container_path(path: tuple[str, ...]) -> tuple[str, ...]:
    """The leading elements of a path that hold parts of a page."""
    depth = 0
    while depth < len(path) and path[depth].split(".")[0] in CONTAINERS:
        depth += 1
    return path[:depth]


def content_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that tag-path ratios select as the main text."""
    ratios: dict[tuple, _Ratios] = defaultdict(_Ratios)
    places = [_container_path(b.path) for b in blocks]
    own: dict[tuple, _Ratios] = defaultdict(_Ratios)
    for block, place in zip(blocks, places, strict=True):
        own[place].add(block)
    # Adding to every path that a block lies under smooths single blocks and rare paths.
    for place, sums in own.items():
        for depth in range(len(place) + 1):
            ratios[place[:depth]].include(sums)
    children = defaultdict(set)
    for path in ratios:
        if path:
            children[path[:-1]].add(path)
    cut, top = set(), ()
    # Go down from the root as long as one element holds all that is left.
    while children[top]:
        scores = {path: ratios[path].score() for path in children[top]}
        direct = own[top].score() if top in own else 0.0
        best = max(*scores.values(), direct)
        weak = {path for path, score in scores.items() if score < CUT * best}
        strong = children[top] - weak
        inside = [i for i, place in enumerate(places) if place == top or place[:len(top) + 1] in strong]
        for path in weak:
            held = [i for i, place in enumerate(places) if place[:len(path)] == path]
            # Parts between blocks of the article, such as captions, belong to it.
            between = inside and inside[0] < held[0] and held[-1] < inside[-1]
            if not between and path[-1].split(".")[0] not in LISTS:
                cut.add(path)
        if len(strong) != 1 or (next_top := next(iter(strong)))[-1].split(".")[0] in ("article", "main"):
            break
        if direct >= CUT * best:
            break
        top = next_top
    menus = {path for path, sums in ratios.items()
             if path and sums.linked >= LINKED * (sums.plain + sums.linked) and sums.blocks > 1}
    left_out = cut | menus
    kept = {place for place in own if not any(place[:depth] in left_out for depth in range(1, len(place) + 1))}
    return [block for block, place in zip(blocks, places, strict=True) if place in kept]


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, one to a line, white space within them turned into single spaces."""
    kept = [block for block, apart in page_blocks(html or "") if not apart]
    outside = [block for block in kept if all(name.split(".")[0] != "form" for name in block.path)]
    # Some pages stand in one form as a whole; any other form is left out.
    if 2 * sum(len(b.text) for b in outside) >= sum(len(b.text) for b in kept):
        kept = outside
    return "\n".join(block.text for block in content_blocks(kept))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the main text of each page, to ``pages`` (page_id, url, html) and leaves out ``html``.

    Every row gives one row. Null or empty pages and pages without text give an empty text. Columns other than page_id
    and url are left out.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
