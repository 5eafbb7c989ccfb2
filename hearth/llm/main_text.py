"""Main text of web pages by composite text density.

Every element of a page gets its characters per tag, adjusted for how much of them is link
text. The element whose children's densities sum highest is the core of the article. The article
is the element that encloses the core as article, main or the parent of sections; on pages
without one it is everything from the first to the last part that is as dense as the threshold,
the lowest density from the core up to the body. Link-heavy parts under it are dropped.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

# Comments, declarations, and tags. Quotes count after an equals sign only, and what isn't closed
# runs to the end, so that every page is read once.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+)(>|\Z)", re.S
)
_MARKS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe svg xmp".split())
# Elements that are never part of an article.
DROPPED = RAW | set("head nav footer aside select button dialog menu object canvas".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# An opening tag ends these elements if they are still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = set("body article main section div form table ul ol dl blockquote".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements that are part of an article whatever their names say.
NEVER_ASIDE = HEADINGS | set("html body article main form".split())
# First or last parts of class, id and role names that mark something else than the article.
ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer login masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended "
    "related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Those that, after another word, can say what a part of an article is about, as in "stock-share".
CONTENT_NAMES = set("comment notice reply search share".split())


def _set_aside(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in DROPPED or (tag == "header" and not inside_article):
        return True
    if not attributes or tag in NEVER_ASIDE:
        return False
    for kind, *found in _MARKS.findall(attributes):
        for name in "".join(found).lower().split():
            # Parts of an article have ids made from their headings, such as "related-work".
            if kind.lower() == "id" and (inside_article or tag == "section"):
                if name in ASIDE_NAMES:
                    return True
                continue
            parts = re.split(r"[-_]+", name)
            last = parts[-1] in ASIDE_NAMES and not (inside_article and len(parts) > 1 and parts[-1] in CONTENT_NAMES)
            if parts[0] not in ("has", "no", "with") and (parts[0] in ASIDE_NAMES or last):
                return True
    return False


class _Page:
    """Elements in page order as parallel lists, and the text of the blocks between them."""

    def __init__(self, source: str):
        self.parent, self.tag = [-1], ["#page"]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [0], [0], [0]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.linked = self.total = 0
        self._read(source)
        for i in range(len(self.tag) - 1, 0, -1):
            for counts in (self.chars, self.tags, self.link_chars, self.link_tags):
                counts[self.parent[i]] += counts[i]

    def _read(self, source: str) -> None:
        stack, open_, block, at = [0], Counter(), 0, 0
        aside = article = links = 0  # depth in the stack at which each began
        end = len(source)

        def close(depth: int) -> None:
            nonlocal aside, article, links, block
            for i in stack[depth:]:
                open_[self.tag[i]] -= 1
                if self.tag[i] not in INLINE:
                    block += 1
            del stack[depth:]
            aside = 0 if aside >= depth else aside
            article = 0 if article >= depth else article
            links = 0 if links >= depth else links

        def add(text: str) -> None:
            if "&" in text:
                text = html.unescape(text)
            if not text:
                return
            size = len("".join(text.split()))
            self.total += size
            if links:
                self.linked += size
            if not aside:
                self.texts.append((stack[-1], block, text))
                self.chars[stack[-1]] += size
                if links:
                    self.link_chars[stack[-1]] += size

        while at < end:
            found = _TOKEN.search(source, at)
            if not found:
                add(source[at:])
                break
            if found.start() > at:
                add(source[at : found.start()])
            at = found.end()
            closing, tag, attributes, closed = found.groups()
            if not tag:
                continue
            if not closed:  # a lone "<" in the text
                add(found.group())
                break
            tag = tag.lower()
            if closing:
                if open_[tag] > 0:
                    depth = len(stack) - 1
                    while self.tag[stack[depth]] != tag:
                        depth -= 1
                    close(depth)
                continue
            if tag not in INLINE:
                block += 1
                if open_["p"] > 0:
                    depth = len(stack) - 1
                    while self.tag[stack[depth]] in INLINE:
                        depth -= 1
                    if self.tag[stack[depth]] == "p":
                        close(depth)
            while tag in ENDS and self.tag[stack[-1]] in ENDS[tag]:
                close(len(stack) - 1)
            if tag == "br":
                add(" ")
            if tag in VOID or attributes.endswith("/"):
                if not aside:
                    self.tags[stack[-1]] += 1
                continue
            if tag in RAW:
                after = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                at = after.end() if after else end
                continue
            if tag == "main":  # the names of what holds it tell of the page's layout
                aside = 0
            if not aside and _set_aside(tag, attributes, bool(article)):
                aside = len(stack)
            if tag == "a" and not links:
                links = len(stack)
            if tag in ("article", "main") and not article:
                article = len(stack)
            counted = int(not aside)
            self.parent.append(stack[-1])
            self.tag.append(tag)
            self.chars.append(0)
            self.tags.append(counted)
            self.link_chars.append(0)
            self.link_tags.append(counted * (tag == "a"))
            stack.append(len(self.tag) - 1)
            open_[tag] += 1

    def density(self, i: int) -> float:
        """Characters per tag, lowered by the share of link text in the element and the page."""
        chars, link = self.chars[i], self.link_chars[i]
        if not chars:
            return 0.0
        tags = max(self.tags[i], 1)
        plain = chars / max(link, 1) * tags / max(self.link_tags[i], 1)
        base = math.log(chars / max(chars - link, 1) * link + self.linked / max(self.total, 1) * chars + math.e)
        return chars / tags * math.log(max(plain, 1)) / math.log(max(base, 2))


def _enclosing(page: _Page, path: list[int]) -> int | None:
    """The whole that the first element of a path to the body is a part of, if its tags tell."""
    for tag in ("article", "main"):
        found = [i for i in path if page.tag[i] == tag]
        if found:
            return found[-1]
    sections = [i for i in path if page.tag[i] == "section"]
    return page.parent[sections[-1]] if sections else None


def _article_texts(page: _Page) -> list[tuple[int, int, str]]:
    """The texts of a page that belong to its article."""
    n, parent = len(page.tag), page.parent
    densities = [page.density(i) for i in range(n)]
    sums, parts = [0.0] * n, [0] * n
    for i in range(1, n):
        sums[parent[i]] += densities[i]
        parts[parent[i]] += densities[i] > 0
    core = max((i for i in range(n) if i == 0 or page.tag[i] in HOLDERS), key=lambda i: (sums[i], -i))
    path = [core]
    while path[-1] > 0:
        path.append(parent[path[-1]])
    below = next((k for k, i in enumerate(path) if page.tag[i] == "body"), len(path) - 1) + 1
    threshold = min((densities[i] for i in path[:below] if densities[i]), default=0.0)
    whole = _enclosing(page, path)
    # On a page of nothing but text the body is as dense as its parts, and parts a little under
    # the average would miss the threshold. They pass if they are as dense as a paragraph.
    enough = min(threshold, sums[core] / max(parts[core], 1))

    on_path = set(path)
    inside, dropped, heading = [False] * n, [False] * n, [0] * n
    for i in range(n):
        up, linked = max(parent[i], 0), 2 * page.link_chars[i] > page.chars[i]
        # A form can hold the whole page; one that holds fields only has little text.
        sparse = (linked or page.tag[i] == "form") and page.tag[i] in HOLDERS and densities[i] < threshold
        dropped[i] = dropped[up] or (sparse and i not in on_path)
        if whole is None:
            least = enough
        else:  # A page can have several articles side by side, and teasers, which are much sparser.
            beside = page.tag[i] == page.tag[whole] == "article" and parent[i] == parent[whole]
            least = threshold / 4 if beside else math.inf
        dense = i not in on_path and not linked and densities[i] >= least > 0
        inside[i] = i == (core if whole is None else whole) or inside[up] or dense
        heading[i] = i if page.tag[i] in HEADINGS and not linked else heading[up]
    texts = [t for t in page.texts if not dropped[t[0]]]
    kept = [k for k, (i, _, text) in enumerate(texts) if inside[i] and not text.isspace()]
    if not kept:
        return []
    # The headline can stand ahead of the element that holds the text.
    first, levels = kept[0], [page.tag[heading[i]] for i, _, _ in texts]
    if "h1" not in levels[first : kept[-1] + 1]:
        first = next((k for k in range(first - 1, -1, -1) if levels[k] == "h1"), first)
    while first and (levels[first - 1] in HEADINGS or texts[first - 1][2].isspace()):
        first -= 1
    return texts[first : kept[-1] + 1]


def main_text(source: str | None) -> str:
    """The article of an HTML page: blocks in page order, joined by an empty line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    left out. Character references are decoded and white space inside a block is one space. A
    null, empty or textless page gives an empty string; plain text comes back as one block.
    """
    blocks: dict[int, list[str]] = {}
    for _, block, text in _article_texts(_Page(source or "")):
        blocks.setdefault(block, []).append(text)
    joined = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(text for text in joined if text)


def main_text_extractor():
    """A function from an HTML column to its ``main_text``."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract
