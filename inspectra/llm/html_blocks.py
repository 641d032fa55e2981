"""Reading HTML into text blocks with the path of tags and classes that leads to each."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
CLOSED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Elements, and words in class, id or role, that mark what is not the article.
ASIDE_TAGS = frozenset("nav footer aside form header button menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline captcha comment comments "
    "complementary consent contentinfo cookie cookies disclaimer disqus dialog footer form gdpr hidden login masthead menu menubar "
    "modal nav navbar navigation newsletter notice notification overlay pager pagination popup privacy promo promoted promotion "
    "recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription tags toolbar topbar widget widgets".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
# A name that begins so tells what the page has around it, as in "has-sidebar".
LAYOUT_WORDS = frozenset("has no with without".split())
# An element with at least this share of the running text of a page is around the article, not beside it.
WRAPPER_SHARE = 0.9
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """One run of text between block-level tags."""

    path: str
    text: str
    linked: int
    aside: bool


def _step(tag: str, attributes: str) -> tuple[str, bool]:
    """The path step of an element (its tag and first class, digits as 0), and whether it is beside the article."""
    if not attributes or "=" not in attributes:
        return tag, tag in ASIDE_TAGS
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    names = values.get("class", "").split()
    parts = [[w.lower() for w in _WORDS.findall(name)] for value in values.values() for name in value.split()]
    words = {w for part in parts if part and part[0] not in LAYOUT_WORDS for w in part}
    step = f"{tag}.{re.sub('[0-9]+', '0', names[0])}" if names else tag
    aside = tag in ASIDE_TAGS or (bool(words & ASIDE_WORDS) and tag not in ("html", "body", *ARTICLE_TAGS))
    return step.replace(">", ""), aside


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space folded.

    What is marked as beside the article is not if it holds the first main element
    (or else the first article element), or nearly all text of a page without them.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str, frozenset[int]]] = [("", "", frozenset())]  # tag, path, marked elements around it
    marks: list[frozenset[int]] = []  # the marked elements around each block
    articles: dict[str, frozenset[int]] = {}  # those around the first article and the first main element
    parts: list[str] = []
    linked, in_link = 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            at = next((s for s in reversed(stack) if s[0] not in INLINE), stack[0])
            blocks.append(Block(at[1], text, linked, False))
            marks.append(at[2])
        parts.clear()
        linked = 0

    def close(tags: set[str], until: frozenset[str]) -> None:
        """Close the innermost open element of ``tags`` unless one of ``until`` lies above it."""
        nonlocal in_link
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in tags:
                in_link -= sum(s[0] == "a" for s in stack[k:])
                del stack[k:]
                return
            if stack[k][0] in until:
                return

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw) if "&" in raw else raw
        parts.append(text)
        if in_link:
            linked += len(text)

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            flush()
        if token["end"]:
            close({tag}, frozenset() if tag not in INLINE else frozenset(["p", "div", "td", "li", "article", "body"]))
        elif tag not in VOID and not token["attributes"].endswith("/"):
            if tag not in INLINE:
                close({"p"}, frozenset(["div", "td", "li", "article", "section", "body", "blockquote"]))
                if tag in CLOSED_BY_SIBLING:
                    close(CLOSED_BY_SIBLING[tag], frozenset(["ul", "ol", "dl", "table", "select"]))
            elif tag == "a" and in_link:
                close({"a"}, frozenset(["p", "div", "td", "li"]))
            step, aside = _step(tag, token["attributes"])
            _, path, outer = stack[-1]
            if tag in ARTICLE_TAGS:
                articles.setdefault(tag, outer)
            marked = aside and not (tag == "header" and any(s[0] in ARTICLE_TAGS for s in stack))
            inherited = outer | {token.start()} if marked else outer
            stack.append((tag, path if tag in INLINE else f"{path}>{step}", inherited))
            in_link += tag == "a"
    add(page[at:])
    flush()
    wrappers = articles.get("main", articles.get("article"))
    if wrappers is None:
        running: dict[int, int] = defaultdict(int)
        for block, around in zip(blocks, marks, strict=True):
            for mark in around:
                running[mark] += len(block.text) - block.linked
        total = sum(len(b.text) - b.linked for b in blocks)
        wrappers = frozenset(m for m, size in running.items() if size >= WRAPPER_SHARE * total > 0)
    for block, around in zip(blocks, marks, strict=True):
        block.aside = bool(around - wrappers)
    return blocks


def best_container(blocks: list[Block]) -> str:
    """The path of the container with the most running text, or "" if there is none.

    A block counts for the element around it, and half for the next one out, less
    what is linked. If the best container stands in an article or main element,
    that element is taken. Otherwise its parents are, below the body, while each
    adds running text: an article may be split over several sections.
    """
    weight = lambda block: max(len(block.text) - 2 * block.linked, 0)
    scores: dict[str, float] = defaultdict(float)
    for block in blocks:
        if not block.aside:
            parent = block.path.rpartition(">")[0]
            scores[parent] += weight(block)
            scores[parent.rpartition(">")[0]] += weight(block) / 2
    best = max(scores, key=lambda p: (scores[p], p), default="")
    steps = best.split(">")
    for k in range(1, len(steps)):
        if steps[k].split(".")[0] in ARTICLE_TAGS:
            return ">".join(steps[: k + 1])

    def inside(path: str) -> int:
        return sum(weight(b) for b in blocks if not b.aside and f"{b.path}>".startswith(f"{path}>"))

    while len(steps := best.split(">")) > 2 and steps[-2].split(".")[0] not in ("", "html", "body"):
        parent = ">".join(steps[:-1])
        if inside(parent) <= inside(best):
            break
        best = parent
    return best


def text_under(blocks: list[Block], container: str) -> str:
    """The article text in all elements with the container's path."""
    inner = f"{container}>"
    return " ".join(b.text for b in blocks if not b.aside and (b.path == container or b.path.startswith(inner)))
