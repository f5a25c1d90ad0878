"""Parse HTML into well-nested block elements and text nodes, tolerating malformed or deeply nested markup."""

import re
from collections import defaultdict
from collections.abc import Collection
from enum import IntEnum
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Block elements by role: prose, layout containers, and boilerplate that is never part of an article.
PROSE_TAGS = HEADING_TAGS | {
    *("p", "blockquote", "pre", "address", "figure", "figcaption", "caption"),
    *("ul", "ol", "li", "dl", "dt", "dd", "details", "summary", "hgroup"),
}
CONTAINER_TAGS = {
    "article",
    "main",
    "section",
    "div",
    "center",
    "table",
    "tr",
    "td",
    "th",
    "fieldset",
    "form",
}
BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside", "dialog"}
BOILERPLATE_ROLES = {
    "navigation",
    "menu",
    "banner",
    "contentinfo",
    "complementary",
    "dialog",
    "search",
    "alert",
}
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS

# For elements with an optional end tag: (open elements that a new one implicitly closes, scope boundaries).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Class and id keywords that indicate an advert, other boilerplate, or only possible boilerplate.
ADVERT_NAMES = {
    "ad",
    "ads",
    "adsbygoogle",
    "advert",
    "adverts",
    "advertisement",
    "promo",
    "sponsor",
    "sponsored",
}
BOILERPLATE_NAMES = ADVERT_NAMES | {
    *(
        "nav",
        "navbar",
        "navigation",
        "menu",
        "breadcrumb",
        "breadcrumbs",
        "pager",
        "pagination",
        "toolbar",
        "topbar",
    ),
    *(
        "header",
        "masthead",
        "banner",
        "footer",
        "copyright",
        "sidebar",
        "aside",
        "cookie",
        "cookies",
        "consent",
    ),
    *(
        "dialog",
        "modal",
        "popup",
        "newsletter",
        "subscribe",
        "signup",
        "login",
        "comment",
        "comments",
        "replies",
    ),
}
AMBIGUOUS_NAMES = {
    *(
        "notice",
        "alert",
        "search",
        "share",
        "sharing",
        "social",
        "related",
        "recommended",
        "widget",
    ),
    *("reply", "respond", "discussion"),
}
# Classes that describe a container's features or a post's category or tag, rather than the element's role.
MODIFIER_CLASS = re.compile(
    r"(?:(?<!\S)(?:has|with|no)|(?<=\S )(?:category|tag))[-_]\S+"
)

# Matches a comment, an element whose content is never rendered as text, a tag, or a declaration, even if truncated.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|noscript|template|textarea|select|button|iframe|svg|audio|video|canvas)
        (?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    |[!?/][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
LINK = re.compile(r"""href(\s*=\s*["']?(?:https?:)?//)?""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python refuses to parse very long integers. Eight significant digits are already out of range, so the rest can go.
DECIMAL_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")
SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{4,}")


class BoilerplateLikelihood(IntEnum):
    """How strongly an element's markup indicates boilerplate. A wrapper can override any level except ``CERTAIN``."""

    NONE = 0
    SLIGHT = 1
    STRONG = 2
    CERTAIN = 3


class Token(NamedTuple):
    """The key used to align nodes across a site's pages.

    ``name`` is the first CSS class. Ids often vary between pages, so they are normalised to the wildcard ``#``.
    ``variant`` numbers siblings that share a tag and name but differ in id or content.
    """

    tag: str
    name: str = ""
    variant: int = 0


TEXT = Token("#text")


class Node:
    """An element with its child nodes, or a text block.

    ``doubt`` is the node's boilerplate likelihood. ``chars``, ``link_chars`` and ``outward_chars`` (characters in links
    that specify a host) exclude definite boilerplate. ``digest`` hashes the descendant text that is not suspected to be
    boilerplate, and ``shape`` hashes the containers on the path to the first text.
    """

    __slots__ = (
        *("token", "doubt", "anchor", "is_header", "children", "text"),
        *("chars", "link_chars", "outward_chars", "digest", "shape", "n_titles"),
    )

    def __init__(
        self,
        token: Token,
        likelihood: BoilerplateLikelihood = BoilerplateLikelihood.NONE,
        anchor: str = "",
        is_header: bool = False,
    ):
        self.token = token
        self.doubt = likelihood
        self.anchor = anchor
        self.is_header = is_header
        self.children, self.text = [], ""
        self.chars = self.link_chars = self.outward_chars = self.digest = self.shape = (
            self.n_titles
        ) = 0


def parse(html: str | None) -> Node:
    """Parse a page into a block tree, decoding character references, collapsing whitespace and stripping inline markup.

    Definite boilerplate is dropped, except for headers, which may contain the title.
    """
    builder = _OpenElements()
    parts = MARKUP.split(html or "")
    builder.add_text(parts[0])
    for i in range(1, len(parts), 5):
        _, is_end, tag, attributes, text = parts[i : i + 5]
        if is_end:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


def _build_element(tag: str, attributes: str) -> Node:
    if not attributes:
        return Node(
            Token(tag),
            (
                BoilerplateLikelihood.CERTAIN
                if tag in BOILERPLATE_TAGS
                else BoilerplateLikelihood.NONE
            ),
            is_header=tag == "header",
        )
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "")
    element_id = attrs.get("id", "")
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    is_boilerplate = (
        is_hidden or tag in BOILERPLATE_TAGS or attrs.get("role") in BOILERPLATE_ROLES
    )
    name = SERIAL_NUMBER.sub(
        "",
        next(
            iter(classes.split()), "#" if element_id and tag in CONTAINER_TAGS else ""
        ),
    )
    return Node(
        Token(tag, name),
        (
            BoilerplateLikelihood.CERTAIN
            if is_boilerplate
            else _boilerplate_likelihood_by_name(
                tag,
                _split_name_words(MODIFIER_CLASS.sub("", classes)),
                _split_name_words(element_id),
            )
        ),
        anchor=" ".join(NAME_WORD.findall(element_id)) if name == "#" else "",
        is_header=not is_hidden and "header" in f"{tag} {classes} {element_id}".lower(),
    )


def _split_name_words(names: str) -> set[str]:
    return set(map(str.lower, NAME_WORD.findall(names)))


def _boilerplate_likelihood_by_name(
    tag: str, class_words: set[str], id_words: set[str]
) -> BoilerplateLikelihood:
    # The id of a heading or section is usually a slug of its text, so it can contain any keyword.
    is_slug = tag in HEADING_TAGS or (
        tag in ("section", "article") and len(id_words) > 1
    )
    words = class_words if is_slug else class_words | id_words
    if tag in HEADING_TAGS or tag == "span":
        return (
            BoilerplateLikelihood.STRONG
            if words & ADVERT_NAMES
            else BoilerplateLikelihood.NONE
        )
    if tag == "form" or words & BOILERPLATE_NAMES:
        return BoilerplateLikelihood.STRONG
    words = class_words if tag in PROSE_TAGS else class_words | id_words
    return (
        BoilerplateLikelihood.SLIGHT
        if words & AMBIGUOUS_NAMES or words & BOILERPLATE_NAMES
        else BoilerplateLikelihood.NONE
    )


class _OpenElements:
    def __init__(self):
        self.stack = [Node(Token("body"))]
        self.levels: dict[str, list[int]] = defaultdict(list)
        self.pending = []
        self.link_chars = 0
        self.outward_chars = 0
        self.link = None
        self.muted_spans = 0

    def add_text(self, raw: str) -> None:
        if not self.muted_spans:
            self.pending.append(
                text := (
                    unescape(DECIMAL_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
                )
            )
            if self.link:
                self.link_chars += len(text)
                self.outward_chars += len(text) if self.link[1] else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self.stack[-1].token.tag == "p":
                self._close_from(len(self.stack) - 1)
            if tag in IMPLIED_END_TAGS:
                self._close_nearest(*IMPLIED_END_TAGS[tag])
            self.levels[tag].append(len(self.stack))
            self.stack.append(_build_element(tag, attributes))
        elif tag == "a":
            self.link = LINK.search(attributes)
        elif tag == "br":
            self.pending.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag == "span" and (
            self.muted_spans or _build_element(tag, attributes).doubt
        ):
            self.muted_spans += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self.levels[tag]:
                self._close_from(self.levels[tag][-1])
            self.link = None
        elif tag == "a":
            self.link = None
        elif tag == "span" and self.muted_spans:
            self.muted_spans -= 1

    def finish(self) -> Node:
        self._end_block()
        self._close_from(1)
        _finalize_node(self.stack[0])
        return self.stack[0]

    def _end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            node = Node(TEXT)
            node.text, node.chars, node.digest = (
                text,
                len(text),
                xxh64_intdigest(text.encode()),
            )
            node.link_chars, node.outward_chars = (
                min(self.link_chars, len(text)),
                self.outward_chars,
            )
            self.stack[-1].children.append(node)
        self.pending, self.link_chars, self.outward_chars, self.muted_spans = (
            [],
            0,
            0,
            0,
        )

    def _close_nearest(
        self, tags: Collection[str], scope_tags: Collection[str]
    ) -> None:
        if (level := self._innermost(tags)) > self._innermost(scope_tags):
            self._close_from(level)

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (level for tag in tags for level in self.levels[tag][-1:]), default=0
        )

    def _close_from(self, level: int) -> None:
        while len(self.stack) > level:
            node = self.stack.pop()
            self.levels[node.token.tag].pop()
            if node.children and (
                node.doubt < BoilerplateLikelihood.CERTAIN or node.is_header
            ):
                _finalize_node(node)
                self.stack[-1].children.append(node)


def _finalize_node(node: Node) -> None:
    """Aggregate counts and hashes from the children, and assign variants to distinct containers that share a token."""
    variants = defaultdict(dict)
    for child in node.children:
        node.n_titles += child.n_titles
        if child.doubt < BoilerplateLikelihood.CERTAIN:
            node.chars += child.chars
            node.link_chars += child.link_chars
            node.outward_chars += child.outward_chars
        if not child.doubt:
            node.digest = xxh64_intdigest(child.digest.to_bytes(8, "big"), node.digest)
        if child.token.tag in CONTAINER_TAGS:
            seen = variants[child.token]
            if variant := seen.setdefault(
                (child.anchor, child.shape, child.n_titles > 0), len(seen)
            ):
                child.token = child.token._replace(variant=variant)
    tag, name, _ = node.token
    node.n_titles += tag == "h1"
    if tag in CONTAINER_TAGS:
        first_child = node.children[0]
        node.shape = xxh64_intdigest(f"{tag} {name}".encode(), first_child.shape)
        if not name:
            # Distinguish unnamed containers by their first child's token.
            is_link = (
                first_child.text and 2 * first_child.link_chars > first_child.chars
            )
            node.token = Token(tag, ">a" if is_link else f">{first_child.token.tag}")
