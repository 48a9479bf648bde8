"""Main text of web pages: parser events, text-to-tag ratios, smoothing and threshold clusters.

The standard library's HTML parser streams a page's tags and texts. Texts are
gathered into lines, one for each block element. A line has much text for few
tags in an article, and little in menus and link lists. The ratios of a page's
lines are smoothed with a Gaussian, and lines at or above the threshold (the
standard deviation of the smoothed ratios) mark content. The page's article
or main element that holds such lines, or else each section that does, is
the content region. All its lines belong to the text, however short.

Elements that say what they are, by name, role or class, never count:
menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
styles and readers' comments. An article's own header gives its headings only.

Character references are decoded, and white space inside a line becomes one
space. NULL and empty pages, and pages without text, have an empty text.
Unclosed and stray tags are accepted. Pages of any length are read whole.
Repeated rows each get a row; an empty table gives an empty result; other
columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storeledger.llm.text import small_batches

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split())
SECTIONS = frozenset("article body div main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
SILENT = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script search select "
                   "style svg template textarea title".split())
SILENT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# Words in a class or id that name page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments commentlist consent cookie "
    "cookies disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "promoted promotion related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar".split())
# With one of these the class tells what a layout has or lacks, not what the element is.
LAYOUT = frozenset("has no with without".split())
# Open elements that a start tag ends, besides paragraphs.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_furniture(tag: str, attrs: dict[str, str | None]) -> bool:
    """Whether an element says by name, role, class or id that it holds no article text."""
    if tag in SILENT or (attrs.get("role") or "").lower() in SILENT_ROLES:
        return True
    if "hidden" in attrs or (attrs.get("aria-hidden") or "").lower() == "true":
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        parts = {p.lower() for p in _NAME_PARTS.findall(name)}
        if parts & FURNITURE and not parts & LAYOUT:
            return True
    return False


class _Lines(HTMLParser):
    """Collects the page's lines: text, tags, length of linked text, section, and whether it is furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, str, bool]] = []
        self.parents = [-1]       # by section number, the section around it; 0 is the page
        self.articles = [-1]      # by section number, the outermost article or main element around it
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, section, furniture, article header
        self.text: list[str] = []
        self.tags = self.linked = self.links = 0
        self.block = ""

    def _state(self) -> tuple[int, bool, bool]:
        return self.open[-1][1:] if self.open else (0, False, False)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            section, furniture, header = self._state()
            self.lines.append((text, self.tags, self.linked, section, self.block,
                               furniture or header and self.block not in HEADINGS))
        self.text, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in SILENT:
            self.end_line()
            self._end_open(tag)
            self.block = tag
        self.tags += 1
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID or tag not in BLOCKS and tag not in SILENT and not attrs:
            return
        section, furniture, header = self._state()
        article = self.articles[section]
        furniture = furniture or _is_furniture(tag, dict(attrs)) or tag == "header" and article < 0
        if tag not in BLOCKS and furniture != self._state()[1]:
            self.end_line()
        if tag in SECTIONS:
            self.parents.append(section)
            section = len(self.parents) - 1
            self.articles.append(section if article < 0 and tag in ("article", "main") and not furniture else article)
        self.open.append((tag, section, furniture, header or tag == "header"))

    def _end_open(self, tag: str) -> None:
        """A paragraph, item or cell without an end tag ends where the next one starts."""
        at = len(self.open) - 1
        while at >= 0 and self.open[at][0] not in BLOCKS:
            at -= 1
        if at >= 0 and (self.open[at][0] == "p" or self.open[at][0] in ENDS_OPEN.get(tag, ())):
            del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in SILENT:
            self.end_line()
            self.block = ""
        self.tags += 1
        if tag == "a":
            self.links = max(0, self.links - 1)
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if self.open[i][2] != (i > 0 and self.open[i - 1][2]):
                    self.end_line()
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.links:
            self.linked += len(data)


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """The ratios under a Gaussian window; lines beyond the page's ends don't weigh."""
    reach = int(3 * sigma)
    window = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    whole = np.convolve(ratios, window)[reach:-reach]
    return whole / np.convolve(np.ones(len(ratios)), window)[reach:-reach]


def main_text(html: str) -> str:
    """The main text of a page, one line for each block."""
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.lines
    free = np.array([not furniture for *_, furniture in lines], bool)
    if not free.any():
        return ""
    ratios = smoothed(np.array([(len(text) - linked) / max(1, tags) if f else 0.0
                                for (text, tags, linked, *_), f in zip(lines, free, strict=True)]))
    content = free & (ratios >= min(ratios.std(), ratios[free].max()))
    sections = [section for _, _, _, section, _, _ in lines]
    inside = {page.articles[s] for s, c in zip(sections, content, strict=True) if c} - {-1}
    if inside:
        kept = [page.articles[s] in inside for s in sections]
    else:
        regions = {s for s, c in zip(sections, content, strict=True) if c}
        kept = [s in regions for s in sections]
        for i in range(len(lines) - 2, -1, -1):  # a region's title often stands just outside it
            kept[i] = kept[i] or kept[i + 1] and lines[i][4] in HEADINGS
    return "\n".join(line[0] for line, k, f in zip(lines, kept, free, strict=True) if k and f)


def main_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns of `pages` but the HTML, and `text`, the main text of each page."""
    others = [c for c in pages.columns if c not in (html_col, "text")]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, html_col):
            texts = pa.array([main_text(html or "") for html in batch.column(html_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], texts], [*others, "text"])

    types = dict(pages.dtypes)
    fields = ", ".join(f"`{c}` {types[c]}" for c in others)
    return pages.select(*others, html_col).mapInArrow(extracted, f"{fields}, text string")
