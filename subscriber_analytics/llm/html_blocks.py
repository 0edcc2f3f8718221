"""Main text of web pages by two-pass block classification.

Pass one labels each block from its own evidence: link density, length, share of stop words
and the elements around it. Pass two gives each short or otherwise undecided block the label
of its nearest decided neighbours, so one-word paragraphs of an article stay and stray labels
in a menu go. Undecided ties, and pages without any decided block, follow the elements around
the block.

Names such as "widget" or "sidebar" also occur on wrappers of whole articles, and some sites put
the whole page into one form. Such elements decide only what the text leaves open, not for an
article inside, and not at all if they hold most of the text of a page without articles. Reader
comments are prose like the article, so there the name decides, but only after main text.

Where a page marks articles, what lies outside them is no main text, unless more prose lies there:
then the story is outside and the marked articles are teasers.

A NULL or empty page gives an empty text. Unclosed elements and pages cut off in the middle
are read as far as they go.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title|button)\b[^>]*>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

#: Elements that start and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul head".split())
#: Elements that can hold blocks, whose surroundings are therefore tracked.
CONTAINER = frozenset(
    "article aside details dialog div dl fieldset footer form head header main menu nav ol "
    "section table ul".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer head menu nav".split())
#: Words in a class, id or role that mark an element as not part of the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disclaimer disqus footer form login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related reply replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Whole class names, ids or roles of comment sections; others, such as "no-comments", tell settings.
COMMENTS = re.compile(r"(?:comment|comments|disqus|reply|replies)(?:[-_]?(?:area|body|box|container|content|item|list|"
                      r"section|text|thread|wrapper))*", re.I)
#: A "<" that begins a tag cut off at the end of the page.
CUT_TAG = re.compile(r"<(?:[a-zA-Z/!?][^>]*)?\Z")
#: Very common words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be by for from has have in is it not of on or that the this to was with you "
    "als auch auf das dem den der des die ein eine für ist mit nicht sich sie und von zu "
    "au avec ce dans de du elle en est et il la le les par pas pour que qui sur un une "
    "al con del el es las lo los más no por se su y".split())

MAX_LINK_DENSITY = 0.5
MIN_LENGTH = 70
MIN_STOP_DENSITY = 0.2


class Region(NamedTuple):
    """What the elements around a block say about it."""

    kind: str = "page"  #: ``article``, ``main``, ``boilerplate`` or ``page``
    named: int = 0  #: where the outermost element with a boilerplate name (or else form) starts, 0 outside any
    form: bool = False  #: ``named`` is a form's place
    comments: bool = False

    @property
    def inside(self) -> bool:
        return self.kind in ("article", "main")


def _region(tag: str, attrs: str, around: Region, at: int) -> Region:
    """What lies inside the element whose opening tag ends at ``at``."""
    if around.kind == "boilerplate" or tag in BOILERPLATE_TAGS or (tag == "header" and not around.inside):
        return Region("boilerplate")
    if tag == "main":
        return Region("main", comments=around.comments)
    whole = [name for m in ATTRIBUTE.finditer(attrs) for name in (m[2] or m[3] or m[4] or "").split()]
    names = [part.lower() for name in whole for part in NAME_PARTS.findall(name)]
    comments = around.comments or any(COMMENTS.fullmatch(name) for name in whole)
    if tag == "article":
        # An article inside another one is a teaser or a reply, which the names around it may tell.
        return Region("article", around.named if around.kind == "article" else 0, around.form, comments)
    if not BOILERPLATE_NAMES.isdisjoint(names) and (around.form or not around.named):
        return Region(around.kind, at, False, comments)
    if tag == "form" and not around.named:
        return Region(around.kind, at, True, comments)
    return around._replace(comments=comments)


#: Text, share of its characters in links, and region.
Block = tuple[str, float, Region]


def blocks(page: str) -> list[Block]:
    """Each non-empty block, in page order."""
    found: list[Block] = []
    around = [("", Region())]
    pieces: list[str] = []
    linked = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((text, min(1.0, linked / len(text)), around[-1][1]))
        pieces.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        pieces.append(piece)
        if in_link:
            linked += len(piece.strip())

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["close"]
        elif tag == "br":
            pieces.append("\n")
        elif tag in BLOCK:
            end_block()
            in_link = False
            if tag in CONTAINER and not m["close"]:
                around.append((tag, _region(tag, m["attrs"], around[-1][1], at)))
            elif tag in CONTAINER:
                depth = next((i for i in range(len(around) - 1, 0, -1) if around[i][0] == tag), None)
                if depth:
                    del around[depth:]
            elif tag == "body" and not m["close"]:
                del around[1:]
    if at < len(page):
        add(CUT_TAG.sub("", page[at:]))
    end_block()
    return found


def decide(text: str, link_density: float, region: Region) -> bool | None:
    """Pass one: True for main text, False for boilerplate, None if the block leaves it open."""
    if region.kind == "boilerplate" or link_density > MAX_LINK_DENSITY:
        return False
    if len(text) < MIN_LENGTH:
        return None
    if region.inside and not region.named:
        return True
    words = text.lower().split()
    stops = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
    return True if stops >= MIN_STOP_DENSITY else None


def _without_side_text(found: list[Block]) -> list[Block]:
    """The blocks, with what the whole page shows to be boilerplate marked so, and wrappers that
    hold most of its text without their names."""
    def marked(when: Callable[[int, Region], bool]) -> list[Block]:
        return [(text, links, Region("boilerplate")) if when(i, region) else (text, links, region)
                for i, (text, links, region) in enumerate(found)]

    total, named = 0, Counter()
    for text, links, region in found:
        if region.kind != "boilerplate" and links <= MAX_LINK_DENSITY:
            total += len(text)
            named[region.named] += len(text)
    marks_article = any(region.inside for _, _, region in found)
    found = [(text, links, region._replace(named=0, form=False)
              if 2 * named[region.named] > total and (region.form or not marks_article) else region)
             for text, links, region in found]
    decided = [i for i, b in enumerate(found) if decide(*b)]
    prose = [i for i in decided if not found[i][2].named]
    first = next((i for i in prose + decided if not found[i][2].comments), len(found))
    found = marked(lambda i, region: region.comments and i > first)
    weights = Counter()
    for i in prose:
        weights[found[i][2].kind] += len(found[i][0])
    inside = weights["article"] + weights["main"]
    if marks_article:
        # The page says where its article is: what lies outside is not main text.
        found = marked(lambda i, region: region.inside == (inside < weights["page"]))
    return found


def main_text(page: str | None) -> str:
    """The main text's blocks, joined by blank lines."""
    found = _without_side_text(blocks(page or ""))
    labels = [decide(*b) for b in found]
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, label in enumerate(labels):
        last = last if label is None else (i, label)
        before.append(last)
    kept: list[str] = []
    after = None
    for i in range(len(found) - 1, -1, -1):
        text, _, region = found[i]
        label = labels[i]
        if label is not None:
            after = (i, label)
        elif region.inside or region.named:
            # Neighbours outside the article, or the named element, say nothing about what is inside it.
            inside = [n for n in (before[i], after)
                      if n and found[n[0]][2].inside == region.inside and found[n[0]][2].named == region.named]
            near = min((abs(n[0] - i) for n in inside), default=0)
            label = any(n[1] for n in inside if abs(n[0] - i) == near) if inside else not region.named
        else:
            near = [(abs(n[0] - i), not n[1]) for n in (before[i], after) if n]
            label = not min(near)[1] if near else True
        if label:
            kept.append(text)
    return "\n\n".join(reversed(kept))


@F.arrow_udf(StringType())
def extract_main_text(pages: pa.Array) -> pa.Array:
    """Column function: the main text of each HTML page, never NULL."""
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())
