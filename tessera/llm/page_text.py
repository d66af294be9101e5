"""Main text of raw web pages by composite text density.

For every element of the page's tree, text density is its characters per tag,
lowered where much of the text is links. An element's density sum adds up the
densities of its children; the main text is the subtree with the largest sum.
The lowest density on the way from it to the body is the threshold for taking
in the neighbouring parts of an article that is cut into several elements.

Elements that never hold an article (scripts, forms, navigation, adverts,
comments) are left out first, by tag, role or class name.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>"""
                  r"""|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)(?:>|\Z)""", re.S)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody "
                   "td tfoot th thead tr ul".split())
#: Elements whose content is not markup; they end at their own end tag only.
_RAW = frozenset("script style textarea title noscript iframe template svg object".split())
_NO_ARTICLE = _RAW | frozenset("head nav footer aside form button select option dialog canvas audio video menu".split())
_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar form".split())
_NAMES = re.compile(
    r"""(?:^|[\s_-])(ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer
    |disqus|footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|promoted|related|replies
    |respond|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)(?=$|[\s_-])""", re.X | re.I)
#: Names that stand for lists of links. Inside an article they may also name its own content, as a restaurant's menu.
_LINK_LISTS = frozenset("menu nav navigation related".split())
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: An open element of the first kind ends where one of its group begins.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
              "th": {"td", "th", "tr"}, "option": {"option"}}


class _Page:
    """A page's elements in document order, and its text with the element and block each piece is in."""

    def __init__(self, source: str):
        self.tags, self.parents, self.left_out, self.by_name = ["#"], [0], [False], [False]
        #: Elements left out by a name that fits lists of links only.
        self.link_lists: set[int] = set()
        self.texts: list[tuple[int, int, str]] = []
        self._block, self._open = 0, [0]
        #: How deep the open elements of each name, and the open blocks, lie in _open.
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._blocks = [0]
        at = 0
        while found := _TAG.search(source, at):
            self._add_text(source[at:found.start()])
            at = found.end()
            name = (found[2] or found[5] or "").lower()
            if not name:
                continue
            if found[1] or found[4]:
                self._end(name)
                continue
            self._start(name, found[3] or found[6] or "")
            if name in _RAW:
                close = re.compile(f"</{re.escape(name)}\\b[^<>]*(?:>|\\Z)", re.I).search(source, at)
                at = close.end() if close else len(source)
                self._end(name)
        self._add_text(source[at:])

    def _add_text(self, text: str) -> None:
        if text:
            self.texts.append((self._open[-1], self._block, html.unescape(text)))

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self._add_text("\n")
        if name in _BLOCK:
            self._block += 1
            self._end_implied({"p"})
        if name in _CLOSED_BY:
            self._end_implied(_CLOSED_BY[name])
        named, left_out = False, name in _NO_ARTICLE
        if attributes:
            values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
            names = {m[1].lower() for m in _NAMES.finditer(f"{values.get('class', '')} {values.get('id', '')}")}
            named = bool(names)
            if named and names <= _LINK_LISTS:
                self.link_lists.add(len(self.tags))
            left_out |= ("hidden" in values or values.get("role", "").lower() in _ROLES
                         or values.get("aria-hidden") == "true"
                         or "display:none" in values.get("style", "").replace(" ", "").lower())
        if name == "header":
            left_out |= not any(self.tags[i] in ("article", "main") for i in self._open)
        self.tags.append(name)
        self.parents.append(self._open[-1])
        self.left_out.append(left_out)
        self.by_name.append(named and name not in ("html", "body"))
        if name not in _VOID:
            self._depths[name].append(len(self._open))
            if name in _BLOCK:
                self._blocks.append(len(self._open))
            self._open.append(len(self.tags) - 1)

    def _close(self, depth: int) -> None:
        """Close the element at ``depth`` and all that is open inside it."""
        for i in self._open[depth:]:
            self._depths[self.tags[i]].pop()
        del self._open[depth:]
        while self._blocks[-1] >= depth:
            self._blocks.pop()

    def _end_implied(self, names: set[str]) -> None:
        """Close the innermost open element of ``names``, unless another container was opened inside it."""
        depth = max((self._depths[name][-1] for name in names if self._depths[name]), default=0)
        if depth and depth >= self._blocks[-1]:
            self._close(depth)

    def _end(self, name: str) -> None:
        if name in _BLOCK:
            self._block += 1
        depth = self._depths[name][-1] if self._depths[name] else 0
        if depth and (name in _BLOCK or depth > self._blocks[-1]):
            self._close(depth)


def _densities(page: _Page, out: list[bool]) -> tuple[list[float], list[int]]:
    """Composite text density and characters of every element, without the elements left ``out``."""
    n = len(page.tags)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = page.tags[i] == "a" or in_link[page.parents[i]]
    for node, _, text in page.texts:
        if not out[node]:
            size = len("".join(text.split()))
            chars[node] += size
            link_chars[node] += size * in_link[node]
    for i in range(n - 1, 0, -1):
        if not out[i]:
            up = page.parents[i]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + 1
            link_tags[up] += link_tags[i] + (page.tags[i] == "a")
    share = link_chars[0] / max(chars[0], 1)
    density = [0.0] * n
    for i in range(n):
        if chars[i]:
            base = math.log(chars[i] / max(chars[i] - link_chars[i], 1) * link_chars[i] + share * chars[i] + math.e)
            ratio = chars[i] / max(link_chars[i], 1) * max(tags[i], 1) / max(link_tags[i], 1)
            density[i] = chars[i] / max(tags[i], 1) * max(math.log(max(ratio, 1)) / base, 0)
    return density, chars


def _own_content(page: _Page) -> set[int]:
    """Elements inside an article that are named like a list of links, but hold mostly other text."""
    if not page.link_lists:
        return set()
    n = len(page.tags)
    chars, link_chars, in_link, in_article = [0] * n, [0] * n, [False] * n, [False] * n
    for i in range(1, n):
        up = page.parents[i]
        in_link[i] = page.tags[i] == "a" or in_link[up]
        in_article[i] = page.tags[up] == "article" or in_article[up]
    for node, _, text in page.texts:
        size = len("".join(text.split()))
        chars[node] += size
        link_chars[node] += size * in_link[node]
    for i in range(n - 1, 0, -1):
        chars[page.parents[i]] += chars[i]
        link_chars[page.parents[i]] += link_chars[i]
    return {i for i in page.link_lists if in_article[i] and 2 * link_chars[i] < chars[i]}


def _left_out(page: _Page) -> list[bool]:
    """Which elements are no part of any article, by themselves or by what they are in."""
    # A class name on a wrapper around the article says nothing about the article.
    wraps = [tag in ("article", "main", "h1") for tag in page.tags]
    for i in range(len(wraps) - 1, 0, -1):
        wraps[page.parents[i]] |= wraps[i] and not page.left_out[i]
    own = _own_content(page)
    out = [False] * len(page.tags)
    for i in range(1, len(out)):
        out[i] = out[page.parents[i]] or page.left_out[i] or (page.by_name[i] and not wraps[i] and i not in own)
    return out


def main_text(source: str | None) -> str:
    """The article of a page: its blocks in order, white space reduced to single spaces, joined by an empty line."""
    if not source:
        return ""
    page = _Page(source)
    out = _left_out(page)
    density, chars = _densities(page, out)
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        sums[page.parents[i]] += density[i]
    best = max(range(len(sums)), key=lambda i: (sums[i], density[i]))
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path if page.tags[i] not in ("#", "html")) if len(path) > 2 else 0.0
    # Take in the other parts of an article that is cut into several elements of one kind.
    children: list[list[int]] = [[] for _ in sums]
    for i in range(1, len(sums)):
        if chars[i] and not out[i]:
            children[page.parents[i]].append(i)
    for i in path[:-1]:
        up = page.parents[i]
        parts = [k for k in children[up] if k != i]
        if page.tags[up] in ("#", "html", "body") or any(
                page.tags[k] == page.tags[i] and density[k] < threshold for k in parts):
            break
        best = up
    articles = [i for i in path if page.tags[i] == "article"] or [i for i in path if page.tags[i] == "main"]
    best = articles[-1] if articles else best
    inside = [False] * len(sums)
    for i in range(len(inside)):
        inside[i] = i == best or (i > 0 and inside[page.parents[i]])
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if inside[node] and not out[node]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(x for x in (" ".join("".join(parts).split()) for parts in blocks.values()) if x)


def page_texts(pages: DataFrame, source: str = "html", column: str = "text") -> DataFrame:
    """``pages`` with ``source`` replaced by its main text and ``n_chars``, the text's length.

    NULL and empty pages have an empty text, as have pages without any article text. Repeated rows
    keep a row each; an empty table gives no rows.
    """
    kept = pages.drop(source, column, "n_chars")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column("_source")]
            rest = batch.drop_columns(["_source"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string()),
                                              pa.array([len(x) for x in texts], pa.int64())],
                                             [*rest.schema.names, column, "n_chars"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields)
    return pages.select(*kept.columns, F.col(source).alias("_source")).mapInArrow(
        extract, f"{fields}`{column}` string, n_chars bigint")
