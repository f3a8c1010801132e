"""Main text of web pages by composite text density.

A page becomes a tree of its block elements.  Parts that name themselves as menus,
adverts, comments and the like are left out, unless they wrap the article, as a form or a
layout block around the whole page does.  For the rest, characters per tag are
weighed by how much of them is links; a block's sum is that of its children's densities.
The block with the largest sum is the article; the lowest density on its way up to the
body is the threshold from which further blocks belong to it.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.llm.batches import by_slices

#: A comment, a tag whose values may be quoted, or a declaration.  A quote opens only after ``=``.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>"
    r"|<[!?][^>]*>",
    re.DOTALL,
)
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
BLOCKS = set(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th"
    " caption blockquote pre figure figcaption address hr details summary center hgroup".split()
)
UNWANTED = set(
    "head nav footer aside form button select menu dialog svg canvas object audio video map header".split()
)
CLOSED_BY = {
    "p": BLOCKS | UNWANTED, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "tr": {"tr"}, "head": {"body"},
}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
BOILERPLATE = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promos?|promotion|banner|cookies?|consent"
    r"|notice|sidebar|complementary|comments?|disqus|replies|reply|menu|nav|navbar|navigation|breadcrumbs?|footer"
    r"|contentinfo|header|masthead|share|sharing|social|related|newsletter|subscribe|popup|modal|widget)(?![a-z])",
    re.IGNORECASE,
)
#: Headings of an article, which are no page header.
OWN_HEADER = re.compile(r"(?<![a-z])(?:article|post|entry|story|news)[-_]?header(?![a-z])", re.IGNORECASE)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "header"}
CONTENT = {"html", "body", "main"}


@dataclass(slots=True)
class Block:
    """A block element, or text between blocks; sizes include all that lies in it."""

    tag: str
    parent: Block | None
    dropped: bool = False
    doubtful: bool = False
    parts: list[Block | str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _is_doubtful(tag: str, attributes: str, parent: Block) -> bool:
    """Whether tag or name speak for boilerplate, though the block may also wrap the article."""
    if tag in CONTENT:
        return False
    if tag == "header":
        inside = parent
        while inside is not None:  # an article's own heading stays
            if inside.tag in ("article", "main"):
                return False
            inside = inside.parent
        return True
    named = " ".join(filter(None, (x for found in NAMES.findall(attributes) for x in found))) if attributes else ""
    named = OWN_HEADER.sub("", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", named))
    return tag == "form" or bool(BOILERPLATE.search(named))


def parse(page: str) -> Block:
    """The tree of a page's blocks; unclosed and misplaced tags are mended as browsers do."""
    root = here = Block("html", None)
    links, at = 0, 0
    while True:
        found = MARKUP.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text and not here.dropped:
            text = html.unescape(text) if "&" in text else text
            here.parts.append(text)
            size = len("".join(text.split()))
            here.chars += size
            here.link_chars += size if links else 0
        if not found:
            return root
        at = found.end()
        close, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if not close and tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in BLOCKS and tag not in UNWANTED:
            here.tags += not close
            if tag == "a":
                links = 0 if close else 1
                here.link_tags += not close
            elif tag == "br":
                here.parts.append(" ")
        elif close:
            target = here
            while target is not None and target.tag != tag:
                target = target.parent
            if target is not None and target.parent is not None:
                here, links = target.parent, 0
        elif tag not in ("html", "body") or here is root:
            while here.parent is not None and tag in CLOSED_BY.get(here.tag, ()):
                here = here.parent
            unwanted = tag in UNWANTED and tag not in ("form", "header")
            block = Block(tag, here, here.dropped or unwanted, _is_doubtful(tag, attributes, here))
            here.parts.append(block)
            if tag != "hr":
                here = block


def _blocks(root: Block) -> list[Block]:
    """All kept blocks, parents first."""
    found, waiting = [], [root]
    while waiting:
        block = waiting.pop()
        found.append(block)
        waiting += [p for p in reversed(block.parts) if isinstance(p, Block) and not p.dropped]
    return found


def _drop_doubtful(root: Block) -> None:
    """Drops doubtful blocks that don't wrap the article.

    Those that do hold an article element or, on pages without one, most of the unlinked text.
    """
    blocks = _blocks(root)
    plain = {id(b): b.chars - b.link_chars for b in blocks}
    holds = {id(b): b.tag in ("article", "main") and not b.doubtful for b in blocks}
    for block in reversed(blocks[1:]):
        plain[id(block.parent)] += plain[id(block)]
        holds[id(block.parent)] |= holds[id(block)]
    for block in blocks:
        small = holds[id(root)] or 2 * plain[id(block)] <= plain[id(root)]
        block.dropped = block.doubtful and not holds[id(block)] and small


def _weigh(root: Block) -> list[Block]:
    _drop_doubtful(root)
    blocks = _blocks(root)
    for block in reversed(blocks):
        if block.parent is not None:
            up = block.parent
            up.chars, up.link_chars = up.chars + block.chars, up.link_chars + block.link_chars
            up.tags, up.link_tags = up.tags + block.tags + 1, up.link_tags + block.link_tags
    share = root.link_chars / max(1, root.chars)
    for block in reversed(blocks):
        chars, tags, linked, link_tags = block.chars, max(1, block.tags), max(1, block.link_chars), max(1, block.link_tags)
        if chars:
            base = math.log(chars / max(1, chars - block.link_chars) * block.link_chars + share * chars + math.e)
            block.density = chars / tags * max(0.0, math.log(max(1.0, chars / linked * tags / link_tags)) / math.log(max(base, 1.0001)))
        if block.parent is not None:
            block.parent.density_sum += block.density
    return blocks


def _text(block: Block) -> str:
    """Text of all kept blocks in page order, one line each."""
    lines: list[list[str]] = [[]]
    waiting: list[Block | str | None] = [block]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            lines[-1].append(part)
        else:
            lines.append([])
            if part is not None and not part.dropped:
                waiting += [None, *reversed(part.parts)]
    return "\n".join(line for line in (" ".join("".join(x).split()) for x in lines) if line)


def main_text(page: str) -> str:
    """The article of a page; empty if nothing is left once other parts are gone."""
    blocks = _weigh(parse(page))
    best = max(blocks, key=lambda b: b.density_sum)
    if not best.density_sum:
        return _text(blocks[0])
    path, block = [], best
    while block is not None:
        path.append(block)
        block = block.parent
    threshold = min(b.density for b in path if b.density)
    # An article is returned whole at least, and so are all articles of one main part.
    first = next((i for i, b in enumerate(path) if b.tag in ("article", "main")), 0)
    best = path[first]
    # Go up as long as all other parts of the next block are as dense as the way to the body.
    for i, up in enumerate(path[first + 1 :], first + 1):
        parts = [p for p in up.parts if isinstance(p, Block) and not p.dropped and p.chars and p is not path[i - 1]]
        sparse = [p for p in parts if p.density < threshold and p.tag not in HEADINGS and p.tag != "article"]
        if sparse and not any(b.tag == "main" for b in path[i:]):
            break
        for part in sparse:
            part.dropped = True
        best = up
    return _text(best)


def extract(page: Column) -> Column:
    """Main text of an HTML page.

    Character references are decoded, white space in a block is one space, blocks are
    joined by a line feed.  A null or empty page, or one without an article, gives "".
    """

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = lambda pages: pa.array([main_text(p) for p in pages.to_pylist()], pa.string())
        return by_slices(work, batches, pa.string())

    return texts(page)
