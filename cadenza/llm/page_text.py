"""Main text of web pages by differencing neighbouring pages of a host.

A page's markup is cut into lines of text, without the parts that HTML itself
names as navigation, adverts, forms, scripts or comments.  Pages are then sorted by host
and URL path, each page's lines are aligned with those of the nearest pages by
their longest common subsequence, and the lines they share are deleted.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEAR = 2  # pages before and after a page that it is compared with
COPY = 0.8  # pages that share this part of the longer one's text are copies
BATCH_CHARS = 4 << 20

# Elements without running text, and elements whose start ends a line.
DROPPED = {
    "head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select", "textarea",
    "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu",
}
BLOCKS = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
# Names in class, id or role that mark such parts in other elements.
NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|side-?bar|footer|cookies?|consent|notice|"
    r"newsletter|subscribe|popup|modal|share|social|comments?|replies|disqus|related|login|search|contentinfo|complementary)(?:$|[\s_-])",
    re.I,
)
# Names of articles that are only remarks on another one, or lead to it.
SIDE_ARTICLE = re.compile(r"(?:^|[\s_-])(?:comments?|reply|replies|teasers?|related|ads?|advert\w*|sponsor\w*|promo\w*)(?:$|[\s_-])", re.I)
ATTRIBUTES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)

# Inside a marked article, text in these elements is the author's own even if
# another article repeats it.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "td", "th", "dd", "dt", "figcaption", "summary"}


def _unwanted(name: str, attributes: str, in_article: bool) -> bool:
    if name in DROPPED or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    # Within a line, a name marks words of the text and not a part of the page.
    named = SIDE_ARTICLE if name == "article" else NAMED if name in BLOCKS else None
    for key, value in ATTRIBUTES.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true" or named and key in ("class", "id", "role") and named.search(value):
            return True
    return False


def text_lines(page: str) -> tuple[list[str], list[bool]]:
    """The page's lines of text, those of its article alone if it marks one,
    and which of them are an article's prose."""
    lines: list[tuple[str, bool, bool]] = []
    line: list[str] = []
    open_: list[str] = []
    skip = article = 0  # depth of open elements where each began, 0 for none
    at = 0

    def end_line() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            block = next((x for x in reversed(open_) if x in BLOCKS), "")
            lines.append((text, bool(article), bool(article) and block in PROSE))
        line.clear()

    while at < len(page):
        token = TOKEN.search(page, at)
        if not skip:
            line.append(page[at : token.start() if token else len(page)])
        if not token:
            break
        at, name = token.end(), (token[2] or "").lower()
        if not name:
            continue
        if token[1]:
            if name in open_:
                depth = len(open_) - open_[::-1].index(name)
                if not skip and name in BLOCKS:
                    end_line()
                if article and depth <= article:
                    end_line()
                    article = 0
                if skip and depth <= skip:
                    skip = 0
                del open_[depth - 1 :]
            continue
        if name in BLOCKS and not skip:
            end_line()
        if name == "br" and not skip:
            line.append(" ")
        if name in VOID or token[3].endswith("/"):
            continue
        if name in ("p", "li", "td", "th", "tr", "dd", "dt", "option") and name in open_[-2:]:
            del open_[len(open_) - 1 - open_[::-1].index(name) :]
            skip = skip if skip <= len(open_) else 0
        open_.append(name)
        if not skip and _unwanted(name, token[3], bool(article)):
            if name in BLOCKS or name in DROPPED:
                end_line()
            skip = len(open_)
        elif name in ("article", "main") and not skip and not article:
            article = len(open_)
        if name in RAW:  # text up to the end tag, whatever it holds
            stop = re.compile(f"</{name}\\s*>", re.I).search(page, at)
            if not skip:
                line.append(page[at : stop.start() if stop else len(page)])
            at = stop.start() if stop else len(page)
    end_line()
    if any(inside for _, inside, _ in lines):
        lines = [x for x in lines if x[1]]
    return [text for text, _, _ in lines], [prose for _, _, prose in lines]


def _longest(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``own`` and each prefix of ``other``."""
    row = np.zeros(len(other) + 1, np.int32)
    for x in own:
        row[1:] = np.maximum(row[1:], row[:-1] + (other == x))
        np.maximum.accumulate(row, out=row)
    return row


def _align(own: np.ndarray, other: np.ndarray, i: int = 0, j: int = 0) -> list[tuple[int, int]]:
    """Halve ``own`` and cut ``other`` where both halves together share most, so
    that memory grows with the length of the pages and not with its square."""
    if len(own) < 2:
        found = np.flatnonzero(other == own[0]) if len(own) else []
        return [(i, j + int(found[0]))] if len(found) else []
    half = len(own) // 2
    cut = int(np.argmax(_longest(own[:half], other) + _longest(own[half:][::-1], other[::-1])[::-1]))
    return _align(own[:half], other[:cut], i, j) + _align(own[half:], other[cut:], i + half, j + cut)


def common_lines(left: list[str], right: list[str]) -> list[tuple[int, int]]:
    """The lines of a longest common subsequence, by their numbers in both pages."""
    known = {x: n for n, x in enumerate(set(left) & set(right))}
    a, b = [i for i, x in enumerate(left) if x in known], [i for i, x in enumerate(right) if x in known]
    pairs = _align(np.array([known[left[i]] for i in a]), np.array([known[right[i]] for i in b]))
    return [(a[i], b[j]) for i, j in pairs]


class Page:
    """The lines of one page, or of several in a row with the same text."""

    def __init__(self, host: str, lines: list[str], prose: list[bool]) -> None:
        self.host, self.lines, self.prose = host, lines, prose
        self.rows: list[tuple] = []
        self.shared: set[int] = set()

    def compare(self, other: Page) -> None:
        """Mark the lines that both pages share, unless one is a copy of the
        other: that says nothing about the frame around their text."""
        if self.host != other.host or self.lines == other.lines or all(self.prose) and all(other.prose):
            return
        pairs = common_lines(self.lines, other.lines)
        if sum(len(self.lines[i]) for i, _ in pairs) >= COPY * max(sum(map(len, self.lines)), sum(map(len, other.lines))):
            return
        self.shared.update(i for i, _ in pairs)
        other.shared.update(j for _, j in pairs)

    def own_text(self) -> str:
        """All prose, and the other lines that no near page shares."""
        return "\n".join(x for i, x in enumerate(self.lines) if self.prose[i] or i not in self.shared)


def difference(pages: Iterator[Page]) -> Iterator[Page]:
    """Compare each page with the ``NEAR`` before and after it; it is passed on
    once all of them are known."""
    near: deque[Page] = deque()
    for page in pages:
        for other in near:
            page.compare(other)
        near.append(page)
        if len(near) > NEAR:
            yield near.popleft()
    yield from near


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, URL, ``text`` and ``n_chars`` of every page.

    ``text`` holds the article's blocks in page order, one to a line.  A null
    or empty page has an empty text.  Pages without a host in their URL are
    compared with no other.  Repeated pages count as one and all keep its text.
    The first and last pages of a partition have near pages on one side only.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).withColumns(
        {"host": F.regexp_extract(F.lower("url"), r"^(?:[a-z]+://)?([^/?#]*)", 1),
         "path": F.regexp_extract("url", r"^(?:[a-zA-Z]+://)?[^/?#]*([^?#]*)", 1)}
    )

    def run(batches):
        kinds = pa.int64()

        def read() -> Iterator[Page]:
            nonlocal kinds
            page = None
            for batch in batches:
                kinds = batch.schema.types[0]
                for *row, source, host in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "html", "host")), strict=True):
                    lines, prose = text_lines(source or "")
                    if not page or not host or page.host != host or page.lines != lines:
                        if page:
                            yield page
                        page = Page(host or f"no host, row {row[0]}", lines, prose)
                    page.rows.append(row)
            if page:
                yield page

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            page, address, text = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(page, kinds), pa.array(address, pa.string()), pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())],
                ["id", "url", "text", "n_chars"],
            )

        done, size = [], 0
        for page in difference(read()):
            text = page.own_text()
            for row in page.rows:
                done.append((*row, text))
                size += len(text) + 100
                if size > BATCH_CHARS:
                    yield batch_of(done)
                    done, size = [], 0
        if done:
            yield batch_of(done)

    kind = pages.schema["id"].dataType.simpleString()
    ordered = pages.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id")
    made = ordered.select("id", "url", "html", "host").mapInArrow(run, f"id {kind}, url string, text string, n_chars long")
    return made.withColumnsRenamed({"id": id_col, "url": url_col})
