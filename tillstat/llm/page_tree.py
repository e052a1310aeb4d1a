"""Web pages as trees of block elements with the text that each holds directly."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: Elements that stand inside a line; every other element begins and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr"
    # Formulas
    " math maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle"
    " msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not part of the visible text.
HIDDEN = frozenset("annotation annotation-xml button canvas iframe noscript object script select style svg template textarea title".split())
#: An open element of the key is closed by the start of one of these; "p" is closed by any block.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "head": {"body"}}
#: An open element outside the nearest of these is not closed by the start of another.
SCOPE = frozenset("ul ol dl table div section article main body".split())

#: Hidden elements that hold no others; without an end tag they take the rest of the page.
RAW = frozenset("script style textarea title".split())
#: Elements inside more than these are not nested further, as in browsers.
MOST_NESTED = 512

# A quoted value may hold ">", but then it is short: a quote that is never closed does not take in the page.
_TOKEN = re.compile(
    r"""<!--|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"<>]*+"|'[^'<>]*+'|"[^"]{0,1000}+"|'[^']{0,1000}+'){0,200}+|[^>]*)>""", re.DOTALL
)
_NAMES = re.compile(r"""\b(class|id|role|data-part)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Block:
    tag: str
    parent: int
    names: dict[str, str]
    texts: list[tuple[int, str]] = field(default_factory=list)  # position in the page, text
    linked: int = 0  # characters inside links
    subtree: list[int] = field(default_factory=lambda: [0, 0])  # characters, of which inside links


def parse(page: str) -> list[Block]:
    """The blocks of a page in the order in which they begin; a parent comes before its children.

    Misplaced end tags are ignored and missing ones implied, so any text is a page.
    """
    blocks = [Block("#page", -1, {})]
    stack: list[tuple[str, int]] = [("#page", 0)]
    words: list[str] = []
    links = linked = at = order = 0
    # Behind the last ">" there are no tags, and of some elements there are no more ends.
    last, endless = page.rfind(">") + 1, set()
    if (comment := page.find("<!--", last)) >= 0:
        page = page[:comment]

    def flush() -> None:
        nonlocal linked, order
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            own = blocks[stack[-1][1]]
            own.texts.append((order, text))
            order += 1
            own.linked += min(linked, len(text))
        linked = 0

    def close(depth: int) -> None:
        nonlocal links
        if any(tag not in INLINE for tag, _ in stack[depth:]):
            flush()
        links -= sum(tag == "a" for tag, _ in stack[depth:])
        del stack[depth:]

    while at < len(page):
        found = _TOKEN.search(page, at, last) if at < last else None
        text = page[at : found.start() if found else len(page)]
        if text:
            words.append(unescape(text))
            linked += len(text) if links else 0
        if not found:
            break
        at = found.end()
        if found[0] == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            continue
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), 0)
            if depth:
                close(depth)
            continue
        if tag in HIDDEN:
            if tag not in endless and (tag in RAW or not found["attributes"].endswith("/")):
                end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(page, at, last)
                if end or tag in RAW:
                    at = end.end() if end else len(page)
                else:  # what follows is as visible as before
                    endless.add(tag)
            words.append(" ")
            continue
        if tag in VOID:
            words.append(" " if tag != "wbr" else "")
            continue
        if tag not in INLINE:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = stack[depth][0]
                if open_tag == "p" or tag in CLOSED_BY.get(open_tag, ()):
                    close(depth)
                    break
                if open_tag in SCOPE:
                    break
            flush()
            names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(found["attributes"])} if found["attributes"] else {}
            blocks.append(Block(tag, stack[-1][1], names))
            if len(stack) < MOST_NESTED:
                stack.append((tag, len(blocks) - 1))
        elif len(stack) < MOST_NESTED:
            links += tag == "a"
            stack.append((tag, stack[-1][1]))
    close(1)
    flush()
    for block in reversed(blocks):
        block.subtree[0] += sum(len(t) for _, t in block.texts)
        block.subtree[1] += block.linked
        if block.parent >= 0:
            for k in (0, 1):
                blocks[block.parent].subtree[k] += block.subtree[k]
    return blocks
