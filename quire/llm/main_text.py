"""The main text of web pages, found by the distribution of text over their lines.

A page is stripped of its markup, which leaves a line for each block of text
and an empty line where a section begins or ends. Links count as no text, and
parts that are marked as menus, adverts, comments and the like count as
empty. The text lengths are summed over a sliding window of lines: the main
text begins where the sum surges and ends where it dives, and all other lines
between these points are kept, however short.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines summed at once, and the characters from which such a sum counts as a surge.
WINDOW = 3
SURGE = 80

#: Elements whose content is no text of the page.
UNSEEN = frozenset("script style title template noscript svg math canvas iframe object audio video select datalist button textarea".split())
#: Elements that surround an article.
AROUND = frozenset("nav aside footer form dialog menu search".split())
#: Elements that begin and end a section, and those that begin and end a line within one.
SECTIONS = frozenset("body main article section div header nav footer aside form dialog menu search table ul ol li dl blockquote figure details fieldset center".split())
LINES = frozenset("p h1 h2 h3 h4 h5 h6 dt dd tr caption pre figcaption summary address legend hr".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
#: Words of a class or an id that mark a part as no article text.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar widget cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe login "
    "share sharing social related recommended comment comments respond disqus pagination pager copyright toolbar search".split()
)
#: Headings above reader comments, and lines that any page may end with.
COMMENTS = re.compile(r"(\d+ )?(reader )?(comments?|responses?|replies|leave a (comment|reply)|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?", re.IGNORECASE)
LEGAL = re.compile(r"(©|copyright\b).{,200}|.{,200}\ball rights reserved\b.{,50}", re.IGNORECASE)


@dataclass(eq=False)
class Part:
    """A section of a page, or the page itself."""

    tag: str
    above: Part | None = None
    #: Whether its element or its names say that it holds no article text.
    marked: bool = False
    #: Characters of text inside, whether an article begins inside, and whether a main heading does.
    size: int = 0
    core: bool = False
    titled: bool = False

    def around(self) -> Iterator[Part]:
        """The part and those that it lies in."""
        part: Part | None = self
        while part is not None:
            yield part
            part = part.above


@dataclass(eq=False)
class Line:
    text: str
    #: Characters outside links.
    plain: int
    tag: str
    part: Part


class Stripper(HTMLParser):
    """Collects the lines of a page; None stands for the border of a section."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = self.part = Part("")
        self.lines: list[Line | None] = []
        self.pieces: list[str] = []
        self.tag, self.marked, self.linked, self.in_link, self.unseen = "", False, 0, False, ""

    def end_line(self, tag: str = "", marked: bool = False) -> None:
        """End the current line and begin one of the element ``tag``."""
        text = " ".join("".join(self.pieces).split())
        if text and not self.marked:
            self.lines.append(Line(text, max(0, len(text) - self.linked), self.tag, self.part))
            for part in self.part.around():
                part.size += len(text)
                part.titled |= self.tag == "h1"
        self.pieces.clear()
        self.tag, self.marked, self.linked = tag, marked, 0

    def border(self) -> None:
        self.end_line()
        self.lines.append(None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
        elif tag == "a":
            self.in_link = True
        elif tag in ("br", "td", "th"):
            self.pieces.append(" ")
        elif tag in LINES:
            self.end_line(tag, is_marked(tag, attrs))
        elif tag in SECTIONS:
            self.border()
            if tag == "li" and self.part.tag == "li":
                self.part = self.part.above or self.page
            within = any(part.tag in ("article", "main") for part in self.part.around())
            self.part = Part(tag, self.part, is_marked(tag, attrs) or tag == "header" and not within)
            if tag in ("article", "main") and not self.part.marked:
                for part in self.part.around():
                    part.core = True

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
        elif tag == "a":
            self.in_link = False
        elif tag in LINES:
            self.end_line()
        elif tag in SECTIONS:
            self.border()
            self.part = next((part.above for part in self.part.around() if part.tag == tag), None) or self.part

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            self.linked += len(data) if self.in_link else 0


def is_marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element says that it holds no article text."""
    if tag in AROUND:
        return True
    if not attrs or tag in ("body", "main"):
        return False
    of = {name: value or "" for name, value in attrs}
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", f"{of.get('class', '')} {of.get('id', '')}").lower()
    words = set(re.split(r"[^a-z]+", names))
    if tag == "article":
        return not words.isdisjoint(("comment", "comments"))
    return not MARKS.isdisjoint(words) or of.get("role", "").lower() in ROLES or "hidden" in of or of.get("aria-hidden", "").lower() == "true"


def article_lines(lines: list[Line | None], page: Part) -> tuple[list[Line | None], bool]:
    """``lines`` with those of marked parts emptied, and whether the page says which part is its article.

    If it does, the other lines are emptied as well. A mark doesn't count on a
    part around the article, nor does a form around most of what is left.
    """
    around = {part: [*part.around()] for part in {line.part for line in lines if line}}
    apart = {part: any(p.marked and p.tag != "form" and not (p.core and 2 * p.size > page.size) for p in parts) for part, parts in around.items()}
    left = Counter()
    for line in lines:
        if line and not apart[line.part]:
            left.update(dict.fromkeys(around[line.part], len(line.text)))
    apart = {part: apart[part] or any(p.tag == "form" and 2 * left[p] <= left[page] for p in parts) for part, parts in around.items()}
    lines = [line if line and not apart[line.part] else None for line in lines]
    for tag in ("article", "main"):
        declared = {next((p for p in reversed([*line.part.around()]) if p.tag == tag), None) for line in lines if line} - {None}
        if declared:
            article = max(declared, key=lambda p: (p.titled, p.size))
            return [line if line and article in line.part.around() else None for line in lines], True
    return [line if line and not LEGAL.fullmatch(line.text) else None for line in lines], False


def between_surge_and_dive(lines: list[Line | None], declared: bool) -> list[Line]:
    """The lines from the point where the window's sum surges to the one where it dives.

    In an article that the page declares, any text is a surge. Elsewhere it
    takes ``SURGE`` characters outside links, or as many as the fullest window
    has. Of several such stretches the longest counts, and with it the whole
    section that holds it, unless that is the page.
    """
    total = [0, *accumulate((len(line.text) if declared else line.plain) if line else 0 for line in lines)]
    sums = [total[min(i + WINDOW, len(lines))] - total[i] for i in range(len(lines))]
    if not any(sums):
        return []
    least = 1 if declared else min(SURGE, max(sums))
    stretches: list[list[int]] = [[]]
    for i, line in enumerate(lines):
        if line and max(sums[i], sums[max(0, i - WINDOW + 1)]) >= least:
            stretches[-1].append(i)
        elif line:
            stretches.append([])
    core = max(stretches, key=lambda s: sum(lines[i].plain for i in s))
    shared = set.intersection(*({*lines[i].part.around()} for i in core))
    section = next(p for p in lines[core[0]].part.around() if p in shared)
    if section.tag in ("", "body"):
        return [line for line in lines[core[0] : core[-1] + 1] if line]
    return [line for line in lines if line and section in line.part.around()]


def main_text(html: str | None) -> str:
    """The article of a page, its lines parted by blank lines; empty if there is none."""
    page = Stripper()
    page.feed(html or "")
    page.close()
    page.end_line()
    kept = between_surge_and_dive(*article_lines(page.lines, page.page))
    comments = next((i for i, line in enumerate(kept) if line.tag[:1] == "h" and COMMENTS.fullmatch(line.text)), len(kept))
    return "\n\n".join(line.text for line in kept[:comments])


def extracted(pages: DataFrame) -> DataFrame:
    """(``page_id``, ``url``, ``text``) with the main text of every page.

    Pages without html or without an article have an empty text. Repeated
    pages stay, each with its text. Only the three columns are read.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["page_id", "url"]].assign(text=[main_text(html) for html in frame["html"]])

    # as text, since pandas turns whole numbers into floats where some are null
    read = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html")
    return read.mapInPandas(extract, "page_id string, url string, text string").withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType))
