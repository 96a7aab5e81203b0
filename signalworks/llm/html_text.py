"""Main text of web pages by text-to-tag ratio.

The standard library's streaming parser turns a page into lines, one per block.
Lines with much text for their tags stand out; a Gaussian smooths the ratios
over neighbouring lines, and those above a threshold form the content. The
smallest region that holds all of it is then returned, so that headings and
short paragraphs stay, while page furniture never enters. An <article> or <main>
is such a region by itself. Lists of links whose ratio is below the threshold are
left out of both. Names of classes only hint at furniture: a group that holds most
of a page's dense text stays whatever it is called.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.sources.tables import read_table

LANDMARKS = frozenset(["article", "main"])
NEVER_TEXT = frozenset("head title script style noscript template svg math canvas iframe object audio video select button textarea nav footer aside dialog".split())
#: These may stand inside a sentence and don't end it.
INLINE = frozenset("title script style noscript template svg math canvas iframe object audio video select button textarea".split())
#: Everything else ends a head whose end tag was left out.
HEAD_PARTS = frozenset("head title base link meta style script noscript template".split())
GROUPS = frozenset("html body div section header form fieldset ul ol dl table blockquote figure details td".split()) | LANDMARKS | NEVER_TEXT
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = GROUPS | HEADINGS | frozenset("p li dt dd tr th pre hr address figcaption summary caption thead tbody tfoot center".split())
#: Words in class, id and role names that mark page furniture.
FURNITURE = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    discussion disqus gdpr menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted recommended related replies
    respond search share sharing sidebar skip social sponsor sponsored subscribe toolbar widget""".split()
)
#: These mark the page's own header and footer, but the heading of an article inside it.
OUTER_FURNITURE = frozenset("header footer masthead".split())
#: Readers' texts can be longer than the article, so their length does not make them the main text.
DISCUSSION = frozenset("comment comments discussion disqus replies respond".split())
#: Names such as "has-sidebar" tell about a group's surroundings, not about the group.
SURROUNDINGS = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_][\w-]*")
SIGMA = 1.0


class Line(NamedTuple):
    text: str
    tags: int
    linked: int
    level: int
    group: int
    landmark: int
    doubts: tuple[int, ...]


class _Lines(HTMLParser):
    """Collects a page's text lines; ``open`` holds (tag, number, hidden by, landmark, groups around it named like furniture) of each open group."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, str, int, tuple[int, ...]]] = [("", 0, "", 0, ())]
        self.parents = [0]
        self.discussions: set[int] = set()
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = self.linked = self.level = 0
        self.in_link = False
        self.line_doubts: tuple[int, ...] = ()

    def end_line(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                _, group, _, landmark, doubts = self.open[-1]
                self.lines.append(Line(text, max(1, self.tags), self.linked, self.level, group, landmark, doubts + self.line_doubts))
                self.tags = 0
            self.parts = []
        self.linked, self.level, self.in_link, self.line_doubts = 0, 0, False, ()

    def new_group(self) -> int:
        self.parents.append(self.open[-1][1])
        return len(self.parents) - 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag not in HEAD_PARTS and self.open[-1][0] == "head":
            self.open.pop()
        if tag in BLOCKS:
            if tag not in INLINE:
                self.end_line()
            _, _, hidden, landmark, doubts = self.open[-1]
            if tag in GROUPS:
                number = self.new_group()
                if tag in LANDMARKS:
                    hidden = "" if hidden == "form" else hidden
                    if not landmark:
                        landmark, doubts = number, tuple(group for group in doubts if group in self.discussions)
                elif not hidden:
                    hidden = "form" if tag == "form" else "yes" if tag in NEVER_TEXT or tag == "header" and not landmark or _is_invisible(tag, attrs) else ""
                    if names := _furniture_names(tag, attrs, landmark):
                        doubts += (number,)
                        if names & DISCUSSION:
                            self.discussions.add(number)
                self.open.append((tag, number, hidden, landmark, doubts))
            else:
                self.level = int(tag[1]) if tag in HEADINGS else 0
                if not hidden and _furniture_names(tag, attrs, landmark):
                    self.line_doubts = (self.new_group(),)
        elif tag == "br" and self.parts:
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in GROUPS and tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            if tag not in INLINE:
                self.end_line()
            if tag in GROUPS:
                for at in range(len(self.open) - 1, 0, -1):
                    if self.open[at][0] == tag:
                        del self.open[at:]
                        break
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)
            self.linked += len(data.strip()) * self.in_link


def _is_invisible(tag: str, attrs: list) -> bool:
    return tag not in ("html", "body") and any(
        name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value or "", re.I)
        for name, value in attrs
    )


def _furniture_names(tag: str, attrs: list, landmark: int) -> set[str]:
    """Words in a group's class, id and role that mark page furniture."""
    found: set[str] = set()
    if tag not in ("html", "body"):
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                words = set(re.findall(r"[a-z]+", SURROUNDINGS.sub("", re.sub(r"([a-z])([A-Z])", r"\1-\2", value).lower())))
                found |= words & FURNITURE if landmark else words & (FURNITURE | OUTER_FURNITURE)
    return found


def without_furniture(lines: list[Line], discussions: set[int]) -> list[Line]:
    """Lines outside the groups named like furniture, unless such a group holds most of the text above the threshold.

    Discussions are kept only on pages that have no such text elsewhere.
    """
    if not any(line.doubts for line in lines):
        return lines
    threshold = content_lines(lines)[1]
    dense = [len(line.text) * (len(line.text) >= threshold * line.tags) for line in lines]
    mass: dict[int, int] = {}
    for line, size in zip(lines, dense):
        for group in line.doubts:
            mass[group] = mass.get(group, 0) + size
    main = {group for group, size in mass.items() if 2 * size > sum(dense)}
    for kept in (main - discussions, main):
        shown = [row for row in zip(lines, dense) if kept.issuperset(row[0].doubts)]
        if any(size for _, size in shown):
            break
    return [line for line, _ in shown]


def content_lines(lines: list[Line]) -> tuple[np.ndarray, float]:
    """Which lines are content, and the threshold for that: the standard deviation of the smoothed text-to-tag ratios."""
    ratios = np.array([len(line.text) / line.tags for line in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    weight = np.convolve(np.ones(len(ratios)), kernel)[3:-3]
    smooth = np.convolve(ratios, kernel)[3:-3] / weight
    threshold = min(smooth.std(), smooth.max())
    return smooth >= threshold, threshold


def link_lists(lines: list[Line], threshold: float) -> set[int]:
    """Groups of several lines that are mostly links and have little text for their tags."""
    totals: dict[int, np.ndarray] = {}
    for line in lines:
        totals[line.group] = totals.get(line.group, 0) + np.array([1, len(line.text), line.tags, line.linked])
    return {group for group, (count, size, tags, linked) in totals.items() if count > 1 and 2 * linked > size and size < threshold * tags}


def around_content(lines: list[Line], content: np.ndarray, parents: list[int]) -> list[Line]:
    """Lines of the smallest group around all content, without the groups at its edges that have none."""
    held = [0] * len(parents)
    for line, good in zip(lines, content):
        held[line.group] += int(good)
    common = 0
    for group in range(len(parents) - 1, 0, -1):
        if held[group] == content.sum():
            common = group
            break
        held[parents[group]] += held[group]
    # The part of the common group in which each group lies; 0 outside of it. A group is numbered after its parent.
    part = [0] * len(parents)
    part[common] = common or -1
    for group in range(common + 1, len(parents)):
        part[group] = group if parents[group] == common else part[parents[group]]
    parts = {part[line.group] for line, good in zip(lines, content) if good} | {part[common]}
    first, last = np.flatnonzero(content)[[0, -1]]
    return [line for at, line in enumerate(lines) if part[line.group] and (first <= at <= last or part[line.group] in parts)]


def without_bare_headings(kept: list[Line], lines: list[Line]) -> list[Line]:
    """The kept lines without headings over nothing but lines that were left out, such as a list of related pages."""
    stay = {id(line) for line in kept}
    for at in range(len(lines) - 1, -1, -1):
        level = lines[at].level
        if level and id(lines[at]) in stay:
            below = at + 1
            while below < len(lines) and not 0 < lines[below].level <= level and id(lines[below]) not in stay:
                below += 1
            if below > at + 1 and (below == len(lines) or 0 < lines[below].level <= level):
                stay.discard(id(lines[at]))
    return [line for line in kept if id(line) in stay] or kept


def main_text(html: str) -> str:
    """Blocks of the page's main region in page order, one per line; empty if the page has no text."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = without_furniture(parser.lines, parser.discussions) if parser.lines else []
    if not lines:
        return ""
    content, threshold = content_lines(lines)
    mass: dict[int, int] = {}
    for line, good in zip(lines, content):
        if line.landmark:
            mass[line.landmark] = mass.get(line.landmark, 0) + len(line.text) * (1000 if good else 1)
    best = max(mass, key=lambda region: (mass[region], -region), default=0)
    lists = link_lists(lines, threshold)
    inside = np.array([line.landmark == best for line in lines])
    unlisted = inside & np.array([line.group not in lists for line in lines])
    picked = unlisted if (unlisted & content).any() else inside
    region = [line for line, pick in zip(lines, picked) if pick]
    kept = region if best else around_content(region, content[picked], parser.parents)
    # Only lines of the same landmark can stand below a heading.
    near = [line for line in parser.lines if line.landmark == best]
    return "\n".join(line.text for line in without_bare_headings(kept, near))


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; a null page has empty text.

    Each row is read on its own, so repeated rows give repeated results; other columns are not read.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every landed page with its length in characters."""
    return with_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
