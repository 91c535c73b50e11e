"""Extract the main text of web pages by the distribution of their line blocks.

Stripped of its markup, a page is a list of lines, one per block element, and
its article stands out as a run of lines with much text. For each line with text,
the text lengths of it and the next such lines (a line block) are added up. Where
that sum first surges above a threshold the main text begins, where it dives to
nothing after the last surge it ends, and every line between is kept.

What surrounds an article has lines too. Elements that are never part of one
(menus, footers and the like, by element or by class name) are left out, and
link texts outside article and main elements count as no text in the sums. Forms
lose their controls and labels; the rest of a form is read if it holds an article
or main element or a surge of its own, as some sites put whole pages in a form.
Where the main
text touches an article or main element, it is widened to the whole element;
elsewhere a title before it, with the short lines between, belongs to it.

Class names are only a hint: an article or main element is never left out for
its own, and if a page has no surge otherwise, the element with the most text
among those left out for their class names is read after all. An element
without its end tag is left out up to the end of its parent, or to the next
article or main element.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines of a block, and the text length in it that marks the main text.
BLOCK_LINES = 3
SURGE_CHARS = 80

_RAW = "script|style|title|noscript|template|svg|math|iframe|object|canvas|audio|video|textarea|select"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?:/>|>.*?(?:</(?P=raw)\s*>|\Z))|<[!?][^>]*>"""
    r"""|<(?P<end>/?)(?P<name>[a-z][\w:-]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.S | re.I,
)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br input".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NEVER_MAIN = frozenset("nav footer aside menu dialog button".split())
_MAIN = frozenset(("article", "main"))
_LABELS = frozenset(("label", "legend"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that often lack an end tag, or have one too many.
_LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
#: Class names of a reader's comment, which may be an article element of its own.
_COMMENT = re.compile(r"""\b(?:class|id)\s*=\s*["']?[^"'>]*\b(?:comment|reply)\b""", re.I)
#: Class names and ids of what surrounds an article.
_AROUND = re.compile(
    r"(?:(?:site|page|top|bottom|left|right|user|reader|post|article|social|cookie|google)[-_]?)?"
    r"(?:nav|navbar|navigation|menu|footer|sidebar|ads?|advert|adverts|advertisement|adsense|banner|promo|sponsor|sponsored|cookies?|consent|gdpr|notice|popup|modal|overlay"
    r"|newsletter|subscribe|signup|login|search|breadcrumbs?|share|sharing|social|related|recommended|pagination|pager|widget|comments?|disqus|respond|replies)"
    r"(?:[-_]?(?:bar|box|list|area|section|container|wrapper|links|form|block|unit|slot|thread|content|inner|message|\d+))*",
    re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass(eq=False)
class Form:
    """A form; marked tells whether it holds an article or main element."""

    marked: bool = False


@dataclass
class Line:
    """The text pieces of one block; linked counts the characters inside links.

    element numbers the outermost article or main element around the line; 0 is none.
    """

    element: int = 0
    form: Form | None = None
    heading: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.pieces)).split())


def _surrounds(name: str, attributes: str, inside: bool) -> str:
    """'element' or 'class' if an element is never part of an article by that; else ''."""
    if name in _NEVER_MAIN or name == "header" and not inside:
        return "element"
    if name in _MAIN:
        return "element" if inside and _COMMENT.search(attributes) else ""
    if name in ("html", "body") or not attributes:
        return ""
    return "class" if any(_AROUND.fullmatch(word) for found in _NAMES.findall(attributes) for word in "".join(found).split()) else ""


@dataclass
class Skipped:
    """An element being left out: its name, how many of that name are open, and the other elements open in it."""

    name: str
    at: int
    by_class: bool
    closed: bool  # whether an end tag of its name follows at all
    depth: int = 1
    open: Counter = field(default_factory=Counter)
    chars: int = 0
    links: bool = False

    def ends_at(self, name: str, opens: bool, around: Counter) -> str:
        """'inside' if the element ends with this tag, 'before' if it ended before it, else ''."""
        if name == self.name:
            self.depth += 1 if opens and name not in _LOOSE else -1
            return "" if self.depth > 0 else "inside"
        if opens:
            self.open[name] += 1
            return "before" if name in _MAIN and not self.closed else ""
        if self.open[name]:
            self.open[name] -= 1
            return ""
        return "before" if around[name] > 0 and name not in _LOOSE and name not in _INLINE else ""


def page_lines(page: str, read: frozenset[int] = frozenset()) -> tuple[list[Line], list[Skipped]]:
    """The lines of a page, without the elements that are never part of an article; and those left out for their class.

    Elements that begin at the places in ``read`` are not left out.
    """
    lines, inside, links, at = [Line()], 0, 0, 0
    element = elements = 0  # the outermost article or main element around, and how many there were
    form, label = None, False  # the form around, and whether a label of it is open
    skipped, by_class = None, []
    tokens = list(_TOKEN.finditer(page))
    around, ends = Counter(), Counter(t["name"].lower() for t in tokens if t["end"])  # elements that are open; end tags to come
    for token in tokens:
        if skipped:
            skipped.chars += 0 if skipped.links else len(page[at : token.start()].strip())
        elif not label and token.start() > at:
            piece = page[at : token.start()]
            lines[-1].pieces.append(piece)
            lines[-1].linked += len(piece) * (links > 0)
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        opens = not token["end"]
        whole = name in _VOID or token["attributes"].endswith("/")
        ends[name] -= not opens
        if skipped:
            skipped.links = opens if name == "a" else skipped.links
            ended = not whole and skipped.ends_at(name, opens, around)
            if not ended:
                continue
            skipped = None
            lines.append(Line(element, form))
            if ended == "inside":
                continue
        why = opens and not whole and token.start() not in read and _surrounds(name, token["attributes"], inside > 0)
        if why:
            skipped = Skipped(name, token.start(), why == "class", ends[name] > 0)
            by_class += [skipped] * skipped.by_class
            if name not in _INLINE:
                lines.append(Line(element, form))
            continue
        if not whole:
            around[name] += 1 if opens else -(around[name] > 0)
        if name == "br":
            lines[-1].pieces.append("\n")
        elif name == "a":
            links = int(opens)
        elif form and name in _LABELS:
            label = opens
        elif name not in _INLINE:
            if name in _MAIN:
                inside = max(0, inside + (1 if opens else -1))
                elements += opens and inside == 1
                element = elements if inside else 0
                if form and opens:
                    form.marked = True
            elif name == "form":
                form = (form or Form()) if opens else None
            links, label = 0, False
            lines.append(Line(element, form, opens and name in _HEADINGS))
    if skipped:
        skipped.chars += len(page[at:].strip())
    elif not label:
        lines[-1].pieces.append(page[at:])
    return lines, by_class


def _blocks(lengths: list[int], block_lines: int) -> list[int]:
    return [sum(lengths[k : k + block_lines]) for k in range(len(lengths))]


def _without_forms(lines: list[tuple[Line, str]], block_lines: int, surge_chars: int) -> list[tuple[Line, str]]:
    """The lines without those of forms that hold neither an article or main element nor a surge."""
    kept = []
    for form, group in groupby(lines, lambda pair: pair[0].form):
        held = list(group)
        if not form or form.marked or max(_blocks([len(text) - line.linked for line, text in held], block_lines)) >= surge_chars:
            kept += held
    return kept


def main_text(page: str | None, block_lines: int = BLOCK_LINES, surge_chars: int = SURGE_CHARS) -> str:
    """The main text of a page, its blocks apart by an empty line; empty for null or a page without one.

    White space inside a block becomes one space, character references are
    decoded. If no line block reaches surge_chars, any text counts as a surge, so a
    page with only short texts keeps them; if all text is linked, links count too.
    """
    read: frozenset[int] = frozenset()
    while True:
        found, skipped = page_lines(page or "", read)
        lines = [(line, text) for line in found if (text := line.text())]
        lines = _without_forms(lines, block_lines, surge_chars) or lines
        lengths = [len(text) if line.element else max(0, len(text) - line.linked) for line, text in lines]
        longest = max(skipped, key=lambda one: one.chars, default=None)
        enough = any(line.element for line, _ in lines) or max(_blocks(lengths, block_lines), default=0) >= surge_chars
        if enough or not longest or longest.chars < surge_chars:
            break
        read |= {longest.at}
    if not any(lengths):
        lengths = [len(text) for _, text in lines]
    blocks = _blocks(lengths, block_lines)
    surge = surge_chars if max(blocks, default=0) >= surge_chars else 1
    surges = [k for k, block in enumerate(blocks) if block >= surge]
    if not surges:
        return ""
    first, end = surges[0], surges[-1]
    while not lengths[first]:
        first += 1
    while end < len(blocks) and blocks[end]:
        end += 1
    above = first
    while above and lengths[above - 1]:
        above -= 1
    first = next((k for k in range(above, first) if lines[k][0].heading), first)
    touched = {line.element for line, _ in lines[first:end]} - {0}
    return "\n\n".join(text for k, (line, text) in enumerate(lines) if first <= k < end or line.element in touched)


def extract_main_text(pages: Column) -> Column:
    """main_text of a column of whole pages; never null."""

    @F.arrow_udf("string")
    def extracted(texts: pa.Array) -> pa.Array:
        return pa.array([main_text(t.as_py()) for t in texts], pa.string())

    return extracted(pages)
