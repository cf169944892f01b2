"""Main text of web pages by text density.

The standard library's parser streams a page's events into lines, one for each
block of text, with the number of tags seen since the line before.  The ratio
of text to tags, smoothed over neighbouring lines, is high in running text and
low in menus and notices.  Lines above a threshold select the page's content
region: the closest section that holds most of them.  Dense lines elsewhere belong
to the content too, with the headings and paragraphs that adjoin them.  Parts
whose markup names them as navigation, forms, comments and the like are left out,
unless they hold the article or most of the page's dense text: then the name tells of
the page's layout, as in ``has-sidebar``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession

from lotwise.llm.common import batch_of, slices, table

# Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section select summary
table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose text is never shown as content.
HIDDEN = frozenset("""head title script style noscript template svg iframe object canvas audio video nav footer aside
button select textarea dialog menu""".split())
# Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a sibling or the end of their parent closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
REGIONS = frozenset("article main section div body table td".split())
# Words in class, id or role that suggest a part that isn't content.
NOT_CONTENT = re.compile(r"""(?ix)(?<![^\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|
    nav\w*|newsletter|notice|popup|modal|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|
    complementary|contentinfo|search|alert)(?![^\s_-])""")
# Of these, words for parts that may be longer than the article they come with.
LONG_EXTRAS = re.compile(r"(?i)(?:comments?|disqus|repl(?:y|ies)|cookies?|consent)\Z")
# Words that page builders also give to the blocks that hold the text itself.
LAYOUT = re.compile(r"(?i)(?:^<form.*|sidebar|widget)\Z")
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
_SPACE = re.compile(r"\s+")


@dataclass
class Line:
    text: str
    tags: int
    region: tuple[int, ...]  # the open regions, outermost first
    hidden: bool
    doubted: tuple[int, ...]  # the open elements that may not be content, outermost first
    block: str  # the closest block element
    linked: bool  # mostly links


def telling_names(marks: str) -> dict[str, bool]:
    """The names in ``marks`` up to each word that suggests other things than
    content: ``x-widget-nav-bar`` gives ``x-widget`` and ``x-widget-nav``."""
    if not marks:
        return {}
    if not NOT_CONTENT.search(marks):
        marks = _HUMP.sub("-", marks)  # commentList
        if not NOT_CONTENT.search(marks):
            return {}
    return {mark[:m.end()].lower(): True for mark in marks.split() for m in NOT_CONTENT.finditer(mark)}


def _is_anchor(name: str) -> bool:
    """Whether an id may be made from the words of a heading, as in ``search-methods``."""
    return "-" in name and not any(LONG_EXTRAS.search(n) for n in telling_names(name))


class LineReader(HTMLParser):
    """Turns the parser's events into lines."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.link_chars = 0
        self.in_link = False
        # Tag, hidden, region number or 0, and the doubted elements it is in or is.
        self.open: list[tuple[str, bool, int, tuple[int, ...]]] = []
        self.parts: list[str] = []
        self.tags = self.regions = 0
        self.articles: set[int] = set()
        # For each doubted element its telling names, and whether no element inside it has the same one.
        self.names: list[dict[str, bool]] = []
        self.named_articles: set[int] = set()

    def flush(self):
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        linked = 2 * self.link_chars > len(text)
        self.parts = []
        self.link_chars = 0
        if text:
            self.lines.append(Line(text, self.tags, tuple(n for _, _, n, _ in self.open if n),
                                   *((self.open[-1][1], self.open[-1][3]) if self.open else (False, ())),
                                   next((tag for tag, *_ in reversed(self.open) if tag in BLOCKS), ""), linked))
            self.tags = 0

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "a":
            self.in_link = any(k == "href" for k, _ in attrs)
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.flush()
            return
        hidden, doubted = (self.open[-1][1], self.open[-1][3]) if self.open else (False, ())
        names: dict[str, bool] = {}
        if tag in BLOCKS or tag in HIDDEN:
            self.flush()
            if tag == "p" or tag in CLOSED_BY:
                self._close_open({"p"} if tag == "p" else CLOSED_BY[tag])
            inside_article = any(n in self.articles for _, _, n, _ in self.open)
            marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role") and not (
                k == "id" and inside_article and tag == "section" and _is_anchor(v or "")))
            hidden, doubted = (self.open[-1][1], self.open[-1][3]) if self.open else (False, ())
            hidden = hidden or tag in HIDDEN or tag == "header" and not inside_article or any(k == "hidden" for k, _ in attrs)
            if not hidden and tag not in ("html", "body", "main") and tag not in HEADINGS:
                names = telling_names(marks)
                if tag == "form":
                    names[f"<form {len(self.names)}>"] = True
                if names:
                    doubted = self._doubt(names, doubted)
        number = 0
        if tag in REGIONS:
            self.regions += 1
            number = self.regions
            if tag in ("article", "main"):
                self.articles.add(number)
                if names:
                    self.named_articles.add(number)
        self.open.append((tag, hidden, number, doubted))

    def _doubt(self, names: dict[str, bool], around: tuple[int, ...]) -> tuple[int, ...]:
        for outer in around:
            for name in names.keys() & self.names[outer].keys():
                self.names[outer][name] = False
        self.names.append(names)
        return (*around, len(self.names) - 1)

    def _close_open(self, tags: set[str]):
        """Close an element that the next one implies to have ended."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in BLOCKS:
                return

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS or tag in HIDDEN:
            self.flush()
        if tag == "a" or tag in BLOCKS:
            self.in_link = False
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "annotation":  # the source of a formula, which isn't shown
            return
        self.parts.append(data)
        if self.in_link:
            self.link_chars += len(data.strip())


def smoothed(values: Sequence[float], sigma: float = 1.0) -> list[float]:
    """Gaussian smoothing over neighbours, up to three ``sigma`` away."""
    reach = math.ceil(3 * sigma)
    weights = [math.exp(-k * k / (2 * sigma * sigma)) for k in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        pairs = [(w, values[i + k]) for k, w in zip(range(-reach, reach + 1), weights) if 0 <= i + k < len(values)]
        out.append(sum(w * v for w, v in pairs) / sum(w for w, _ in pairs))
    return out


def dense(lines: Sequence[Line]) -> list[bool]:
    """Whether each line lies in running text."""
    ratios = smoothed([len(line.text) / max(1, line.tags) for line in lines])
    threshold = sum(ratios) / len(ratios) / 2
    return [ratio >= threshold for ratio in ratios]


def visible_lines(reader: LineReader) -> list[Line]:
    """The lines less those in parts that aren't content.

    A doubted element is content after all if it holds the page's article or most
    of the dense text, or if the elements that share its name do so together, like
    the blocks that a page builder puts all text in.
    """
    lines = [line for line in reader.lines if not line.hidden]
    if not any(line.doubted for line in lines):
        return lines
    held: Counter[int | str] = Counter()  # dense text by doubted element and by name
    articles: Counter[int] = Counter()
    around: dict[int, tuple[int, ...]] = {}
    total = free = 0
    for line, is_dense in zip(lines, dense(lines)):
        if not is_dense:
            continue
        size = len(line.text)
        total += size
        free += 0 if line.doubted else size
        for element in line.doubted:
            held[element] += size
            for name, innermost in reader.names[element].items():
                held[name] += size if innermost else 0
        for region in line.region:
            if region in reader.articles and region not in reader.named_articles:
                articles[region] += size
                # What all lines of the article are in is around it.
                around[region] = tuple(e for e in around.get(region, line.doubted) if e in line.doubted)
    article = max(articles, key=articles.__getitem__, default=0)
    holders = around.get(article, ())

    def is_content(element: int) -> bool:
        if element in holders and articles[article] > free:
            return True
        names = reader.names[element]
        if article and element not in holders and not all(map(LAYOUT.search, names)):
            return False
        most = total * (0.9 if any(map(LONG_EXTRAS.search, names)) else 0.5)
        return held[element] > most or all(held[name] > most for name in names)

    content = {element for element in held if isinstance(element, int) and is_content(element)}
    return [line for line in lines if content.issuperset(line.doubted)]


def widened(lines: Sequence[Line], kept: Sequence[bool]) -> list[bool]:
    """``kept`` and what adjoins it: back to the first heading or paragraph, and on
    to the last paragraph before another heading.  Lines of links end both."""
    out = list(kept)
    for order, ends in ((range(len(lines) - 1, -1, -1), HEADINGS | {"p"}), (range(len(lines)), {"p"})):
        adjoins, between = False, []
        for i in order:
            if kept[i]:
                adjoins, between = True, []
            elif lines[i].linked or lines[i].block in HEADINGS - ends:
                adjoins = False
            elif adjoins:
                between.append(i)
                if lines[i].block in ends:
                    for k in between:
                        out[k] = True
                    between = []
    return out


def main_text(html: str | None) -> str:
    """The blocks of the page's main text, in order, joined by line feeds."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    lines = visible_lines(reader)
    if not lines:
        return ""
    weight: dict[int, int] = {}
    chosen = 0
    for line, is_dense in zip(lines, dense(lines)):
        if is_dense:
            chosen += len(line.text)
            for region in line.region:
                weight[region] = weight.get(region, 0) + len(line.text)
    # The innermost region with most of the chosen text; regions are numbered from outside in.
    articles = [r for r in weight if r in reader.articles]
    best = max((r for r in articles if 2 * weight[r] > chosen), default=0) or \
        max((r for r in weight if 10 * weight[r] > 9 * chosen), default=0)
    if not best:
        return "\n".join(line.text for line in lines)
    # Outside the region a line must be dense by itself, not by its neighbours.
    least = sum(len(line.text) / max(1, line.tags) for line in lines) / len(lines) / 2
    kept = [best in line.region or not line.linked and len(line.text) / max(1, line.tags) >= least for line in lines]
    return "\n".join(line.text for line, keep in zip(lines, widened(lines, kept)) if keep)


_RESULT = "page_id long, url string, text string, n_chars long"


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page (page_id, url, html), empty if it has none.

    Null and empty pages give empty texts; a tag that the page breaks off in is
    text; repeated pages are read each; other
    columns are ignored.
    """

    def run(batches):
        for rows in slices(batches):
            texts = list(map(main_text, rows["html"]))
            yield batch_of(list(zip(rows["page_id"], rows["url"], texts, map(len, texts))), _RESULT)

    return pages.select("page_id", "url", "html").mapInArrow(run, _RESULT)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, base_dir, "pages"))
