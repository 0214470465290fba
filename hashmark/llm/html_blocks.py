"""Parse HTML into text blocks attached to a tree of layout nodes. Malformed markup is handled as browsers handle it."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Prior probabilities that an element is content, based on its markup. In order: marked as boilerplate; has a name that
# includes a boilerplate word, or may wrap the whole page; has a name with a word used by both boilerplate and articles.
FURNITURE, SUSPECT, DOUBTFUL = 0.002, 0.2, 0.7

# Tags grouped by their role in a page.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section table td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS.union(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_TAG_PRIORS = dict.fromkeys(
    "aside dialog footer header menu nav".split(), FURNITURE
) | {"form": SUSPECT}
_IMPLICITLY_CLOSED_TAGS = {
    tag: group
    for group in ({"li"}, {"dd", "dt"}, {"td", "th"}, {"tr"})
    for tag in group
}
_LIST_TAGS = frozenset("dl menu ol table ul".split())

# Keywords in a class, id or role. Boilerplate words mark non-article content, ambiguous words can also be the article's
# topic (e.g. "market-share"), and layout words only describe position or presentation.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment comments complementary contentinfo
    disqus footer masthead modal nav navbar pager pagination popup promo sidebar sponsored toolbar widget""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """advertising alert banner consent cookie cookies menu navigation newsletter notice related replies reply share
    sharing social sponsor subscribe""".split()
)
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons container form icons item left link links list main media page panel
    posts primary reader right section signup site slot stories top user wrap wrapper""".split()
)
_KNOWN_WORDS = _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS | _LAYOUT_WORDS
# A name with one of these prefixes (e.g. "has-sidebar") describes the surrounding layout, not the element itself.
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Bit flags that text inherits from its enclosing elements.
_UNSEEN, _MARKED, _LINK, _HEADING, _PARAGRAPH = (1 << bit for bit in range(5))


@dataclass
class Node:
    """A layout element. ``label`` is unique among its siblings and stable across pages.

    ``prior`` is the probability that the element is content, based on its own markup. ``linked`` counts its own
    characters inside links, and ``body`` counts those outside both links and headings. ``structured`` is true if any
    of its own text is in a paragraph, heading, list or table cell.
    """

    parent: int
    label: str
    prior: float = 1.0
    in_article: bool = False
    is_main: bool = False
    headline: bool = False
    structured: bool = False
    linked: int = 0
    body: int = 0
    children: dict[str, int] = field(default_factory=dict)


@dataclass
class Page:
    """A parsed page: layout nodes, with parents before children, and text blocks as (node index, text) tuples."""

    nodes: list[Node]
    blocks: list[tuple[int, str]]


def parse_page(html: str) -> Page:
    """Split a page into text blocks, decoding character references and collapsing whitespace.

    Containers, and other block elements with a class or id, become nodes at any depth. Plain paragraphs, headings
    and lists belong to the enclosing node. Inline elements never split a block. Text in scripts, styles, comments,
    the title, controls and hidden inline elements is dropped.
    """
    parser = _PageParser()
    tokens = _MARKUP_PATTERN.split(html)
    parser.read(tokens[0])
    for closing, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.read(text)
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        self.page = Page([Node(-1, "")], [])
        self.pieces: list[tuple[str, int]] = []
        # Stack of open elements as (tag, node index, text flags). ``depths`` maps each tag to its stack positions.
        self.stack: list[tuple[str, int, int]] = [("", 0, 0)]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def read(self, text: str) -> None:
        if not (flags := self.stack[-1][2]) & _UNSEEN:
            self.pieces.append((unescape(text), flags))

    def end_block(self) -> None:
        fragments, self.pieces = self.pieces, []
        if not fragments or not (
            block := " ".join("".join(text for text, _ in fragments).split())
        ):
            return
        sizes = [
            (size, flags) for text, flags in fragments if (size := len(text.strip()))
        ]
        all_boilerplate = all(flags & _MARKED for _, flags in sizes)
        node_index = (
            self._add_node("span", "", FURNITURE)
            if all_boilerplate
            else self.stack[-1][1]
        )
        node = self.page.nodes[node_index]
        for size, flags in sizes:
            node.linked += size if flags & _LINK else 0
            node.body += 0 if flags & (_LINK | _HEADING) else size
            node.structured |= bool(flags & (_PARAGRAPH | _HEADING))
        node.headline |= bool(self.depths["h1"])
        self.page.blocks.append((node_index, block))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _PROSE_TAGS or tag in _CONTAINER_TAGS:
            self._open_block(tag, attributes)
        elif tag in ("br", "hr"):
            self.end_block()
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
            and not attributes.endswith("/")
        ):
            self._open_inline(tag, attributes)

    def close(self, tag: str) -> None:
        if not self.depths[tag]:
            if tag == "p":
                self.end_block()
            return
        closed_tags = [name for name, _, _ in self.stack[self.depths[tag][-1] :]]
        if not _PROSE_TAGS.isdisjoint(closed_tags) or not _CONTAINER_TAGS.isdisjoint(
            closed_tags
        ):
            self.end_block()
        del self.stack[-len(closed_tags) :]
        for name in closed_tags:
            self.depths[name].pop()

    def _open_inline(self, tag: str, attributes: str) -> None:
        _, prior, hidden = _parse_attributes(tag, attributes)
        flags = _UNSEEN * (hidden or tag in _CONTROL_TAGS) | _MARKED * (
            prior <= SUSPECT
        )
        flags |= _LINK * (tag == "a" and "href" in attributes.lower())
        # Track a plain inline element only when nested in the same tag, so its end tag does not close the outer one.
        if flags or self.depths[tag]:
            self._push(tag, self.stack[-1][1], self.stack[-1][2] | flags)

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        self._close_implied(tag)
        (_, node_index, flags), (names, prior, hidden) = self.stack[
            -1
        ], _parse_attributes(tag, attributes)
        in_article = self.page.nodes[node_index].in_article
        # A header inside an article contains the headline, so it is not boilerplate.
        prior = min(
            prior, 1 if tag == "header" and in_article else _TAG_PRIORS.get(tag, 1)
        )
        if hidden or flags & (_UNSEEN | _MARKED):
            prior = min(prior, SUSPECT)
        if tag in _CONTAINER_TAGS or prior < 1 or names and not in_article:
            node_index = self._add_node(tag, names, prior)
        block_flag = (
            _HEADING
            if tag in _HEADING_TAGS
            else _PARAGRAPH if tag in _PROSE_TAGS or tag == "td" else 0
        )
        self._push(tag, node_index, flags & _LINK | block_flag)

    def _push(self, tag: str, node_index: int, flags: int) -> None:
        self.depths[tag].append(len(self.stack))
        self.stack.append((tag, node_index, flags))

    def _close_implied(self, tag: str) -> None:
        if self.depths["p"]:
            self.close("p")
        if siblings := _IMPLICITLY_CLOSED_TAGS.get(tag):
            nearest = max(
                siblings | _LIST_TAGS, key=lambda name: self.depths[name][-1:]
            )
            if nearest in siblings:
                self.close(nearest)

    def _add_node(self, tag: str, names: str, prior: float) -> int:
        parent_index = self.stack[-1][1]
        selector = f"{tag}.{names}"
        parent = self.page.nodes[parent_index]
        parent.children[selector] = ordinal = parent.children.get(selector, 0) + 1
        in_article = parent.in_article or tag in ("article", "main")
        self.page.nodes.append(
            Node(
                parent_index, f"{selector}#{ordinal}", prior, in_article, tag == "main"
            )
        )
        return len(self.page.nodes) - 1


def _parse_attributes(tag: str, attributes: str) -> tuple[str, float, bool]:
    """Return the dot-joined words of an element's class, id and role, their content prior, and whether it is hidden."""
    words, prior, hidden = [], 1.0, False
    for attribute, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        value = "".join(value_groups)
        # Ignore heading ids, which are generated from the heading text.
        if (
            attribute in ("class", "role")
            or attribute == "id"
            and tag not in _HEADING_TAGS
        ):
            for name in value.split():
                parts = [part.lower() for part in _NAME_WORD_PATTERN.findall(name)]
                prior = min(prior, _name_prior(parts))
                words += parts
        hidden |= (
            attribute == "hidden"
            or attribute == "style"
            and "display:none" in value.replace(" ", "")
        )
    return ".".join(words), prior, hidden


def _name_prior(words: list[str]) -> float:
    has_boilerplate_word = not _BOILERPLATE_WORDS.isdisjoint(words)
    if (
        not has_boilerplate_word
        and _AMBIGUOUS_WORDS.isdisjoint(words)
        or words[0] in _QUALIFIER_WORDS
    ):
        return 1.0
    return (
        FURNITURE
        if _KNOWN_WORDS.issuperset(words)
        else SUSPECT if has_boilerplate_word else DOUBTFUL
    )
