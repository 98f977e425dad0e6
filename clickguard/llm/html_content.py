"""The main text of web pages, from parser events and the density of text among tags.

The standard library's parser streams a page's events, and the text between two
block boundaries is one line. Lines in menus, adverts, comments and the like, known by
their tags, roles and names, are set aside. Each other line has a ratio of text
outside links to tags. The ratios are smoothed with a Gaussian, so that a short
paragraph counts like the long ones beside it, and the lines above a threshold
are the content. The innermost region of the page that holds the content is the article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.llm import text_blocks as tb

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that begin and end a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup html li main menu nav ol option p pre
    search section summary table tbody tfoot thead title tr ul""".split())
CELLS = frozenset(("td", "th"))
CONTAINERS = BLOCKS | CELLS
ARTICLES = frozenset(("article", "main"))
#: Elements whose own end tag may be missing, with the ones whose start ends them too.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
            "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th")}

#: Elements that never hold a page's main text.
ASIDE = frozenset("""aside button canvas dialog footer head iframe menu nav noscript object script search select
    style svg template textarea title""".split())
ASIDE_ROLES = frozenset("""alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search toolbar""".split())
#: Words in the class names and ids of such elements.
ASIDE_WORDS = frozenset("""ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright discussion disqus footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice notices pager pagination popup promo promoted recommended related replies respond
    share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
#: Words of names that say what a page has or lacks, such as ``with-sidebar``.
STATE_WORDS = frozenset("disabled enabled has is no off on open with without".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG_START = re.compile(r"<[a-zA-Z/!?]")
_SPREAD = 2.0  # standard deviation of the smoothing, in lines
_KERNEL = np.exp(-np.arange(-4, 5) ** 2 / (2 * _SPREAD ** 2))


@dataclass(slots=True)
class Region:
    """An element that holds lines. Regions come in page order, so a parent is before its children."""

    tag: str
    parent: int
    aside: bool
    form: bool


@dataclass(slots=True)
class Line:
    region: int
    parts: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0


def is_aside(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element's tag, role or names tell that it holds no main text."""
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", *ARTICLES):
        return False
    for name, value in attrs:
        if name == "hidden" or name == "role" and (value or "").lower() in ASIDE_ROLES:
            return True
        if name in ("class", "id"):
            for one in (value or "").split():
                words = {w.lower() for w in _NAME_WORD.findall(one)} - ({"header"} if in_article else set())
                if words & ASIDE_WORDS and not words & STATE_WORDS:
                    return True
    return False


class PageLines(HTMLParser):
    """Collects the lines of a page outside elements that are set aside."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.regions, self.lines = [Region("", 0, False, False)], [Line(0)]
        self._path, self._tags = [0], Counter()  # the open regions and how many of each tag they are
        self._in_article, self._in_link = 0, False

    def updatepos(self, i, j):
        return j  # line numbers are not needed

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>``, which HTML treats as a comment."""
        return self.rawdata.find(">", i) + 1 or -1

    def _end_line(self) -> None:
        if self.lines[-1].parts:
            self.lines.append(Line(self._path[-1]))
        else:
            self.lines[-1].region = self._path[-1]

    def _close(self, depth: int) -> None:
        """Close the open regions from ``depth`` on."""
        ends_line = False
        for i in self._path[depth:]:
            tag = self.regions[i].tag
            self._tags[tag] -= 1
            self._in_article -= tag in ARTICLES
            ends_line |= tag in BLOCKS
        del self._path[depth:]
        self._in_link = False
        if ends_line:
            self._end_line()

    def _close_implied(self, tags) -> None:
        """Close the innermost open block or cell if it is one of ``tags``."""
        depth = len(self._path) - 1
        while depth and self.regions[self._path[depth]].tag not in CONTAINERS:
            depth -= 1
        if self.regions[self._path[depth]].tag in tags:
            self._close(depth)

    def handle_starttag(self, tag, attrs):
        if tag in CONTAINERS:
            if self._tags["p"]:
                self._close_implied(("p",))
            for ended in ENDED_BY.get(tag, ()):
                self._close_implied((ended,))
        aside = tag not in VOID and is_aside(tag, attrs, self._in_article > 0)
        if tag in CONTAINERS or aside:
            outer = self.regions[self._path[-1]]
            self.regions.append(Region(tag, self._path[-1], aside or outer.aside, tag == "form" or outer.form))
            self._path.append(len(self.regions) - 1)
            self._tags[tag] += 1
            self._in_article += tag in ARTICLES
            if tag in BLOCKS:
                self._end_line()
        if tag in CELLS or tag in ("br", "hr"):
            self.lines[-1].parts.append(" ")
        self._in_link |= tag == "a"
        self.lines[-1].tags += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # outside SVG the slash means nothing

    def handle_endtag(self, tag):
        self._in_link &= tag != "a"
        self.lines[-1].tags += 1
        if self._tags[tag] > 0:
            depth = len(self._path) - 1
            while self.regions[self._path[depth]].tag != tag:
                depth -= 1
            self._close(depth)

    def handle_data(self, data):
        if not self.regions[self._path[-1]].aside:
            self.lines[-1].parts.append(data)
            self.lines[-1].linked += len(data) * self._in_link


def whole_markup(html: str) -> str:
    """A page without the comment or tag in which it breaks off."""
    comment = html.find("<!--", html.rfind("-->") + 1)
    if comment >= 0 and html.find("</script", comment) < 0:
        html = html[:comment]
    tag = _TAG_START.search(html, html.rfind(">") + 1)
    return html[:tag.start()] if tag else html


def article_region(regions: list[Region], region: np.ndarray, size: np.ndarray, content: np.ndarray) -> int:
    """The region that holds the content: an article or main element with half of it, or the innermost with all of it."""
    held = np.bincount(region, size * content, len(regions)).tolist()
    lines = np.bincount(region, content, len(regions)).tolist()
    for i in range(len(regions) - 1, 0, -1):
        held[regions[i].parent] += held[i]
        lines[regions[i].parent] += lines[i]
    for tag in ("article", "main"):
        for i, r in enumerate(regions):
            if r.tag == tag and 2 * held[i] >= held[0] > 0:
                return i
    return max(i for i in range(len(regions)) if lines[i] == lines[0])


def main_text(html: str | None) -> str:
    """The article of one page, a line for each block; empty for a page without text."""
    page = PageLines()
    page.feed(whole_markup(html or ""))
    page.close()
    lines = [(line, text) for line in page.lines if (text := " ".join("".join(line.parts).split()))]
    if not lines:
        return ""
    region, size, linked, tags, in_form = np.array([
        (line.region, len(text), min(line.linked, len(text)), line.tags, page.regions[line.region].form) for line, text in lines]).T
    in_form = in_form > 0
    outside = ~in_form if 2 * (size * in_form).sum() < size.sum() else np.ones(len(lines), bool)  # it wraps the page
    ratio = outside * (size - linked) / np.maximum(1, tags)
    smooth = np.convolve(ratio, _KERNEL)[4:-4] / np.convolve(np.ones(len(lines)), _KERNEL)[4:-4]
    dense = smooth >= smooth.std()
    content = outside & dense & (2 * linked <= size)
    article = article_region(page.regions, region, size, content if content.any() else outside)
    inside = [i == article for i in range(len(page.regions))]
    for i in range(article + 1, len(inside)):
        inside[i] = inside[page.regions[i].parent]
    menu = (linked >= size) & ~dense if page.regions[article].tag not in ARTICLES else np.zeros(len(lines), bool)
    return "\n".join(text for (_, text), keep in zip(lines, np.array(inside)[region] & outside & ~menu) if keep)


def extract_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of each page: the columns ``keep``, ``text`` and ``n_chars``, its code points.

    The text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and reader comments. White space within a block is one space,
    and blocks are joined by a line feed. Null and empty pages have an empty text.
    Repeated rows give repeated results.
    """
    kept = pages.select(*keep, F.col(html).cast("string").alias("__html"))
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    @tb.stage_task
    def extract(batches):
        for batch in tb.slices(batches, len(schema) - 2):
            found = [main_text(page) for page in batch.columns[-1].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())], schema.fieldNames())

    return kept.mapInArrow(extract, schema)
