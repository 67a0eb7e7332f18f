"""Main text of web pages by tag-path ratios.

Each text block of a page belongs to the path of tags from the root to it.
Blocks of one path are judged together: an article's paragraphs share a path
and hold long, punctuated text, while menus, notices and footers hold short
pieces.  Text length and punctuation per node are summed over each path,
fused into one score, smoothed with the blocks around and compared with what
is typical of the page's text.  Headings and short blocks that belong to chosen
ones stay with them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg math head iframe object canvas select".split())
#: Elements that never have content.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run within a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var".split()
)
#: Elements that hold other things than the article.
ASIDE = frozenset("nav footer aside button menu dialog".split())
#: Words in a class, id or role that name other things than the article.
ASIDE_WORDS = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|nav\w*|menu|breadcrumbs?|side-?bar|footer|masthead|comments?|disqus|repl(?:y|ies)|share|social|related"
    r"|recommend\w*|widget|pagination|pager|toolbar|login|search|complementary|contentinfo)"
)
ASIDE_NAMES = re.compile(rf"(?:^|[^a-z]){ASIDE_WORDS}(?:$|[^a-z])")
#: Within an article such a word must be the whole name, or all but the kind of box: sites derive names from headings, too.
ASIDE_INSIDE = re.compile(
    rf"(?<!\S){ASIDE_WORDS}(?:[-_]+(?:area|articles?|bar|block|box|buttons?|container|form|items?|links?|list|posts?|section"
    r"|signup|slot|stories|unit|widget|wrapper))?(?!\S)"
)
#: Names that tell what a page has or lacks elsewhere, as ``no-sidebar`` or ``comments-open``.
LAYOUT = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled)(?!\S))")
#: Names of what readers wrote, which may be longer than the article.
REPLIES = re.compile(r"(?:^|[^a-z])(?:comments?|disqus|repl(?:y|ies))(?:$|[^a-z])")
#: Elements that hold the article, where a page has them.
MAIN = frozenset(("article", "main"))
#: Elements that divide running text; what encloses them all is the text's home.
PROSE = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr td th".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Characters and punctuation marks of a full paragraph; more of them don't raise a score.
FULL = 300, 5
#: Share of the typical score that a path must reach.
LEAST = 0.6
#: An end tag of these closes no block outside them.
SCOPES = frozenset("article main section div td th table ul ol nav aside footer header form body html".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)",
    re.DOTALL,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
SPACE = re.compile(r"\s+")
PUNCTUATION = re.compile(r"[.,;:!?。，；：！？、]")


class Element:
    """An open tag; ``aside`` holds for certain, ``named`` only where it doesn't enclose the article."""

    __slots__ = ("name", "parent", "main", "aside", "named", "replies", "size", "path")

    def __init__(self, name: str, parent: Element | None, names: str, path: int) -> None:
        self.name, self.parent = name, parent
        self.main = name in MAIN or (parent is not None and parent.main)
        self.aside = name in ASIDE or (name == "header" and not self.main)
        names = LAYOUT.sub(" ", names)
        telling = ASIDE_INSIDE if parent is not None and parent.main else ASIDE_NAMES
        text = name in ("html", "body") or (telling is ASIDE_INSIDE and name in PROSE)
        self.named = not text and (name == "form" or bool(telling.search(names)))
        self.replies = self.named and bool(REPLIES.search(names))
        self.size = 0
        self.path = path

    def chain(self) -> Iterator[Element]:
        """The element and all around it, from the inside out."""
        at: Element | None = self
        while at is not None:
            yield at
            at = at.parent


class Block:
    """Text of one block with its tag path and the element that holds it."""

    __slots__ = ("path", "parts", "within", "linked")

    def __init__(self, path: int, within: Element | None) -> None:
        self.path, self.within = path, within
        self.parts: list[str] = []
        self.linked = 0

    def around(self) -> Iterator[Element]:
        return self.within.chain() if self.within else iter(())

    def home(self) -> Element | None:
        """The element that holds the running text of which the block is a part."""
        inner = True
        for e in self.around():
            # A table cell that holds whole blocks is a part of the page, not of a table.
            if e.name not in INLINE and (e.name not in PROSE or (e.name in ("td", "th") and not inner)):
                return e
            inner = inner and e.name in INLINE
        return None

    def listed(self) -> bool:
        """Whether the block is an item of a list."""
        return next((e.name for e in self.around() if e.name not in INLINE), "") in ("li", "dd")

    def heading(self) -> str:
        """The name of the heading that the block is in, or nothing."""
        return next((e.name for e in self.around() if e.name in HEADINGS), "")

    @property
    def text(self) -> str:
        return SPACE.sub(" ", "".join(self.parts)).strip()


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order; tolerates missing and stray tags."""
    stack: list[Element] = []
    out: list[Block] = []
    open_block: Block | None = None
    paths: dict[tuple[int, str], int] = {}  # a number for each tag path, by that of its parent
    links = at = 0

    def add(raw: str) -> None:
        nonlocal open_block
        if not raw:
            return
        if open_block is None:
            if not raw.strip():
                return
            open_block = Block(stack[-1].path if stack else 0, stack[-1] if stack else None)
            out.append(open_block)
        text = unescape(raw)
        open_block.parts.append(text)
        if links:
            open_block.linked += len(text)

    def close(to: int) -> None:
        nonlocal links
        links -= sum(t.name == "a" for t in stack[to:])
        del stack[to:]

    while at < len(html):
        tag = TOKEN.search(html, at)
        if tag is None:
            add(html[at:])
            break
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].name == name:
                    close(i)
                    break
                if name not in SCOPES and stack[i].name in SCOPES:
                    break
            if name not in INLINE:
                open_block = None
        elif name in HIDDEN:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
                body = html.lower().find("<body", at) if name == "head" and not end else -1
                at = end.end() if end else body if body >= 0 else len(html)
        elif name in EMPTY:
            if name == "br" and open_block is not None:
                open_block.parts.append(" ")
            elif name == "hr":
                open_block = None
        else:
            if name not in INLINE:
                open_block = None
                # A new block ends an open paragraph, and a new item its elder sibling.
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].name == "p" or (stack[i].name == name and name in ("li", "td", "th", "tr", "dt", "dd", "option")):
                        close(i)
                        break
                    if stack[i].name in SCOPES:
                        break
            names = " ".join("".join(n) for n in NAMES.findall(tag[3])).lower()
            path = stack[-1].path if stack else 0
            if name not in INLINE:
                path = paths.setdefault((path, name), len(paths) + 1)
            stack.append(Element(name, stack[-1] if stack else None, names, path))
            links += name == "a"
    return out


def without_asides(found: list[tuple[Block, str]]) -> list[tuple[Block, str]]:
    """The blocks outside of elements that hold other things than the article.

    A form or a telling name says nothing about an element that encloses the
    article or most of the page's text: it wraps the page.
    """
    found = [(b, t) for b, t in found if not any(e.aside for e in b.around())]
    sizes = [max(0, len(t) - b.linked) for b, t in found]
    own = [(b, n) for (b, _), n in zip(found, sizes) if not any(e.replies for e in b.around())]
    if 20 * sum(n for _, n in own) < sum(sizes):
        own = [(b, n) for (b, _), n in zip(found, sizes)]  # a page of replies
    total = sum(n for _, n in own)
    for b, n in own:
        # Text right inside an element is its own; only what lies deeper is enclosed.
        for e in b.around():
            if e is not b.within or e.name in MAIN:
                e.size += n
    large = {e for b, _ in own for e in b.around() if 4 * e.size >= total > 0}
    articles = [e for e in large if e.name in MAIN]
    wraps = {outer for e in articles for outer in e.chain()}
    wraps.update(e for e in large if 2 * e.size > total and (e.main or not articles))
    return [(b, t) for b, t in found if not any(e.named and e not in wraps for e in b.around())]


def scores(found: list[tuple[Block, str]]) -> list[float]:
    """How full the text is on each block's path and around the block."""
    lengths: dict[int, int] = {}
    marks: dict[int, int] = {}
    nodes: dict[int, int] = {}
    for b, t in found:
        lengths[b.path] = lengths.get(b.path, 0) + min(FULL[0], max(0, len(t) - b.linked))
        marks[b.path] = marks.get(b.path, 0) + min(FULL[1], len(PUNCTUATION.findall(t)))
        nodes[b.path] = nodes.get(b.path, 0) + 1
    # A path's ratio is what one of its nodes holds on average.
    ratio = {p: (lengths[p] / n * (1 + marks[p] / n)) ** 0.5 for p, n in nodes.items()}
    raw = [ratio[b.path] for b, _ in found]
    smooth = [sum(raw[max(0, i - 1) : i + 2]) / len(raw[max(0, i - 1) : i + 2]) for i in range(len(raw))]
    return [(r * s) ** 0.5 for r, s in zip(raw, smooth)]


def typical(values: list[float], sizes: list[int]) -> float:
    """The median of ``values``, each counted ``sizes`` times."""
    left = sum(sizes) / 2
    for value, size in sorted(zip(values, sizes)):
        left -= size
        if left <= 0:
            return value
    return 0.0


def with_companions(found: list[tuple[Block, str]], chosen: list[bool]) -> list[bool]:
    """``chosen`` and the headings and short blocks that belong to the chosen ones."""
    n = len(found)
    homes = [b.home() for b, _ in found]
    articles = [next((e for e in b.around() if e.name in MAIN), None) for b, _ in found]
    prose = [2 * b.linked <= len(t) for b, t in found]
    headings = [b.heading() for b, _ in found]
    full = {h for h, c in zip(homes, chosen) if c}
    # In an article, lists and paragraphs belong to the text wherever they are; main also holds other things.
    full |= {a for a, c in zip(articles, chosen) if c and a and a.name == "article"}
    # Sources listed in an article are its text although they are links.
    prose = [p or (a is not None and a in full and a.name == "article" and b.listed()) for p, a, (b, _) in zip(prose, articles, found)]
    told = [next((e for e in b.around() if e.name not in INLINE), None) is not h for (b, _), h in zip(found, homes)]
    out = [c or (p and (h in full or (t and a in full))) for c, p, h, t, a in zip(chosen, prose, homes, told, articles)]
    # The title may stand apart, but not in another article.
    first = out.index(True)
    inside = set(found[first][0].around()) | {None}
    title = next((i for i in range(first - 1, -1, -1) if headings[i] == "h1" and articles[i] in inside), None)
    if title is not None:
        out[title] = True
    last = None
    for i in [i for i in range(n) if out[i]]:
        if last is not None and (
            homes[last] is homes[i] or found[last][0].path == found[i][0].path or (articles[i] and articles[last] is articles[i])
        ):
            out[last + 1 : i] = prose[last + 1 : i]
        last = i
    # A heading goes with what follows it.
    for i in range(n - 2, -1, -1):
        if headings[i] and i != title:
            if out[i + 1]:
                out[i] = out[i] or articles[i] in {None, *found[i + 1][0].around()}
            elif homes[i + 1] is homes[i]:
                out[i] = False
    return out


def main_text(html: str) -> str:
    """The page's article: chosen blocks in page order, joined by one space."""
    found = without_asides([(b, t) for b in blocks(html) if (t := b.text)])
    if not found:
        return ""
    score = scores(found)
    sizes = [max(0, len(t) - b.linked) for b, t in found]
    threshold = LEAST * typical(score, sizes)
    # An article or main element speaks for its blocks, and against others, by the share of the page's text that it holds.
    held: dict[Element, int] = {}
    for (b, _), size in zip(found, sizes):
        for e in b.around():
            if e.name in MAIN:
                held[e] = held.get(e, 0) + size
    shares = [max((held[e] / max(1, sum(sizes)) for e in b.around() if e.name in MAIN), default=0) for b, _ in found]
    most = max(shares)
    chosen = with_companions(found, [s * (1 + share - (most - share) / 2) >= threshold for s, share in zip(score, shares)])
    return " ".join(t for (_, t), c in zip(found, chosen) if c)


def extract_text(pages: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` of every row of ``pages`` with the main text of its ``html``: adds text and n_chars.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space.  A null or empty page, and one
    without text, gives an empty text.  Other columns are dropped.
    """
    fields = [pages.schema[k] for k in keys]
    kept = pages.select(*[pages[k].alias(f"k{i}") for i, k in enumerate(keys)], "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) if h else "" for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(fields)], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=[*(f"k{i}" for i in range(len(fields))), "text", "n_chars"],
            )

    schema = ", ".join(f"k{i} {f.dataType.simpleString()}" for i, f in enumerate(fields))
    return kept.mapInArrow(extract, f"{schema}, text string, n_chars long").toDF(*keys, "text", "n_chars")
