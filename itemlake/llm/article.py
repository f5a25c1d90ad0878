"""Extract the article text from a page that has been matched against its host's wrapper.

The article is in the region whose slots have the highest weight. Within it, wrapper constants are treated as the site
template, and a repeated group of containers after the text as reader comments. Class names and ids are only hints.
"""

from collections.abc import Iterator
from typing import NamedTuple

from itemlake.llm.html_tokens import CONTAINER_TAGS, HEADING_TAGS, BoilerplateLikelihood
from itemlake.llm.wrapper_match import DOUBTED_SHARE, SEVERAL_BLOCKS, Match
from itemlake.llm.wrappers import group_repeated_tokens

# A container is part of the template once it is identical on this many pages.
TEMPLATE_PAGES = 3
# Minimum link density for a container to count as a menu.
MENU_LINK_SHARE = 0.7
# Stop descending when a container's other text exceeds this fraction of its best child container's weight.
OWN_PROSE_SHARE = 0.25
# Container weight multiplier, applied once for a title and once for an article or main element.
HINT_FACTOR = 1.5


class _BlockContext(NamedTuple):
    """A match, its nearest enclosing container classified as article content, and flags describing its ancestors."""

    match: Match
    scope: Match
    in_article: bool = False
    in_records: bool = False
    in_references: bool = False
    in_heading: bool = False


def main_text(page: Match) -> str:
    """Extract the article text, including the last title and lead found while descending to the article's region."""
    region, title_and_lead = page, []
    while inner := _find_inner_region(region, is_page=region is page):
        title_and_lead = (
            _extract_title_and_lead(region, inner, is_page=region is page)
            or title_and_lead
        )
        region = inner
    blocks = list(_iter_text_blocks(region.children, region))
    body = [
        block
        for block in blocks
        if not (block.in_records or block.in_heading or block.match.is_fixed)
    ]
    if (
        sum(term.count / term.n_pages for term in {block.match.term for block in body})
        >= SEVERAL_BLOCKS
    ):
        end = blocks.index(body[-1])
        blocks[end:] = [block for block in blocks[end:] if not block.in_records]
    texts = [block.match.node.text for block in blocks]
    return "\n\n".join(texts if region.has_title else title_and_lead + texts)


def _find_inner_region(region: Match, is_page: bool) -> Match | None:
    """Return the child container of ``region`` that holds the entire article, or None if there is none."""
    candidates = [
        child
        for child in region.children
        if child.tag in CONTAINER_TAGS and child.weight and not _is_link_heavy(child)
    ]
    if not candidates:
        return None
    best = max(
        candidates,
        key=lambda child: child.weight
        * HINT_FACTOR ** (child.has_title + child.has_landmark),
    )
    if sum(child.term is best.term for child in candidates) > 1:
        return None
    if best.has_landmark and best.has_title:
        return best
    if region.tag == "article":
        return None
    if best.has_landmark and not best.is_records:
        return best
    if sum(
        sibling.weight for sibling in _find_continuations(region, best)
    ) > OWN_PROSE_SHARE * (best.headings + best.body):
        return None
    has_own_title = region.node.n_titles == 1 and any(
        child.tag == "h1" and child.has_title for child in region.children
    )
    return None if has_own_title and not is_page else best


def _find_continuations(region: Match, container: Match) -> Iterator[Match]:
    """Yield the siblings that continue a container's text: paragraphs, and similar or alternating containers."""
    groups = group_repeated_tokens([child.node.token for child in region.children])
    group_tokens = set(
        next(group.tokens for group in groups if container.node.token in group.tokens)
    )
    for sibling in region.children:
        is_similar = (
            sibling.node.shape == container.node.shape
            and sibling.node.token[:2] == container.node.token[:2]
        )
        is_section = (
            sibling.tag == container.tag == "section" and not sibling.is_records
        )
        is_repeated = (
            sibling.node.token in group_tokens
            and sibling.term.count > sibling.term.n_parents
        )
        is_continuation = (
            sibling.tag not in CONTAINER_TAGS
            or is_section
            or is_repeated
            or (is_similar and not sibling.node.anchor)
        )
        if is_continuation and sibling is not container:
            yield sibling


def _extract_title_and_lead(region: Match, inner: Match, is_page: bool) -> list[str]:
    """Return the last title before ``inner`` and the text between them. At page level, the lead is paragraphs only."""
    preceding = region.children[: region.children.index(inner)]
    for i in reversed(range(len(preceding))):
        if (
            preceding[i].has_title
            and not preceding[i].has_landmark
            and (titles := _find_headings(preceding[i], {"h1"}, False))
        ):
            between = [
                sibling
                for sibling in preceding[i + 1 :]
                if not (is_page and sibling.tag in CONTAINER_TAGS)
            ]
            lead = (
                block.match
                for block in _iter_text_blocks(between, region)
                if not block.in_records
            )
            return [match.node.text for match in (titles[-1], *lead)]
    return []


def _iter_text_blocks(matches: list[Match], region: Match) -> Iterator[_BlockContext]:
    """Yield text blocks at or below ``matches`` in document order, skipping template, menus and likely boilerplate."""
    stack = [
        _BlockContext(match, region, region.tag == "article")
        for match in reversed(matches)
    ]
    while stack:
        match, scope, in_article, in_records, in_references, in_heading = context = (
            stack.pop()
        )
        if match.node.text:
            yield context
        elif not match.can_be_article or (
            match.is_doubted and not _is_article_content(match, scope)
        ):
            titles = _find_headings(
                match,
                HEADING_TAGS if in_article else {"h1"},
                is_own=in_article or region.tag != "body",
            )
            yield from (
                context._replace(match=title, in_heading=True) for title in titles
            )
        elif not _is_template(match, in_article) and (
            in_references or not _is_menu(match, in_article)
        ):
            child_context = (
                match if match.is_doubted else scope,
                in_article or match.tag == "article",
                in_records or (match.is_records and not match.has_title),
                in_references or _is_link_heavy(match),
                in_heading or match.tag in HEADING_TAGS,
            )
            stack += [
                _BlockContext(child, *child_context)
                for child in reversed(match.children)
            ]


def _is_article_content(container: Match, scope: Match) -> bool:
    """Check whether a container whose name suggests boilerplate holds the article body or one of its sections."""
    if not container.body or (container.is_records and scope.clean):
        return False
    is_substantial = container.body >= OWN_PROSE_SHARE * scope.body
    if container.node.doubt == BoilerplateLikelihood.STRONG:
        return (
            is_substantial
            and DOUBTED_SHARE * container.body >= scope.clean
            and not container.is_records
        )
    has_paragraphs = any(
        child.tag == "p" and child.body for child in container.children
    )
    is_section = container.tag in ("section", "article") or (
        container.node.anchor and container.children[0].tag in HEADING_TAGS
    )
    is_prose = has_paragraphs or container.n_blocks >= SEVERAL_BLOCKS or not scope.clean
    return bool(
        (is_substantial and is_prose and container.body >= scope.clean)
        or (is_section and has_paragraphs)
    )


def _is_template(match: Match, in_article: bool) -> bool:
    """Check whether a container or site title is identical on all pages.

    Table headers are excluded because they can legitimately repeat across pages.
    """
    if not match.is_fixed or match.term.n_pages < TEMPLATE_PAGES:
        return False
    if match.node.n_titles:
        return not in_article
    is_table_header = "th" in (match.tag, match.children[0].tag)
    is_container = match.tag in CONTAINER_TAGS or (
        match.node.token.name and match.tag not in HEADING_TAGS
    )
    return bool(is_container) and not is_table_header and not match.has_landmark


def _is_link_heavy(match: Match) -> bool:
    is_container = (
        match.tag in CONTAINER_TAGS
        or match.has_list
        or (match.tag == "p" and match.node.token.name)
    )
    is_content = match.has_title or match.tag == "article"
    return (
        bool(is_container)
        and not is_content
        and match.node.link_chars >= MENU_LINK_SHARE * match.node.chars > 0
    )


def _is_menu(match: Match, in_article: bool) -> bool:
    """Check whether a match is link-heavy and not a reference list.

    A reference list varies between pages and is either inside the article or made up mostly of external links.
    """
    is_mostly_external = 2 * match.node.outward_chars > match.node.link_chars
    return _is_link_heavy(match) and not (
        match.has_list and not match.is_fixed and (in_article or is_mostly_external)
    )


def _find_headings(match: Match, tags: set[str], is_own: bool) -> list[Match]:
    """Return the non-constant text matches inside headings with the given ``tags``, at or below ``match``.

    Likely boilerplate is skipped, except for headers. A header not known to belong to the article (``is_own``) is
    treated as the site header until it has been seen to vary across pages.
    """
    headings, stack = [], [(match, False)]
    while stack:
        current, in_heading = stack.pop()
        if in_heading and current.node.text:
            headings += [] if current.is_fixed else [current]
        elif not current.node.doubt or (
            current.node.is_header and (is_own or current.term.n_pages > 1)
        ):
            stack += [
                (child, in_heading or current.tag in tags)
                for child in reversed(current.children)
            ]
    return headings
