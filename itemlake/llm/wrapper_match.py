"""Match a page against its host's wrapper and score each node using host-wide statistics for its DOM path."""

from collections import Counter
from collections.abc import Mapping

from itemlake.llm.html_tokens import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    BoilerplateLikelihood,
    Node,
)
from itemlake.llm.wrappers import ROOT, Term, Wrapper, hash_path

# Weight multiplier for text in a container whose name suggests boilerplate.
DOUBTED_SHARE = 0.25
# A container is a record list if records make up at least this fraction of its weight.
RECORD_SHARE = 0.75
# Minimum average block count for a path to count as holding more than a single line.
SEVERAL_BLOCKS = 1.5


class Match:
    """A DOM ``node`` with its wrapper ``term`` and the matches of its ``children``.

    Weights are the average number of non-link characters per page in a path's slots, split into ``headings``, ``clean``
    body text and ``doubted`` (suspected boilerplate) containers. Constant text has zero weight. Paragraph weights are
    summed, but a repeated group of records, such as comments, is weighted as a single record.
    """

    __slots__ = (
        *("node", "tag", "term", "children", "is_fixed", "is_record", "is_records"),
        *(
            "headings",
            "clean",
            "doubted",
            "n_blocks",
            "has_title",
            "has_landmark",
            "has_list",
        ),
    )

    def __init__(self, node: Node, term: Term):
        self.node = node
        self.tag = node.token.tag
        self.term = term
        self.children = []

    @property
    def body(self) -> float:
        return self.clean + self.doubted

    @property
    def is_doubted(self) -> bool:
        """Whether the name suggests boilerplate, unless the container has a variable title and multi-line content."""
        return bool(self.node.doubt) and not (
            self.has_title and self.n_blocks >= 1 + SEVERAL_BLOCKS
        )

    @property
    def can_be_article(self) -> bool:
        likelihood = self.node.doubt
        return likelihood < BoilerplateLikelihood.STRONG or (
            likelihood == BoilerplateLikelihood.STRONG
            and self.n_blocks >= SEVERAL_BLOCKS
        )

    @property
    def weight(self) -> float:
        """The content score used to compare this node with its siblings."""
        if not self.can_be_article:
            return 0.0
        multiplier = DOUBTED_SHARE if self.is_doubted else 1
        return multiplier * (self.headings + self.clean) + DOUBTED_SHARE * self.doubted

    def weigh(self, exclude_constants: bool) -> None:
        """Aggregate weights and flags from the children, whose weights must already be computed."""
        node, term, tag = self.node, self.term, self.tag
        self.headings = self.clean = self.doubted = self.n_blocks = record_weight = 0.0
        self.has_title, self.has_landmark, self.has_list = (
            False,
            tag in ("article", "main"),
            tag in ("ul", "ol"),
        )
        is_constant = (
            exclude_constants and term.constant is not None and term.n_pages > 1
        )
        if node.text and not is_constant:
            self.clean, self.n_blocks = term.chars / term.count, 1.0
        term_counts = (
            Counter(child.term for child in self.children)
            if len(self.children) > 1
            else {}
        )
        for child in self.children:
            self.has_title |= child.has_title
            if not child.can_be_article or (
                is_constant and not child.node.doubt and not child.doubted
            ):
                continue
            scale = (
                1 if child.is_record else child.term.count / child.term.n_parents
            ) / term_counts.get(child.term, 1)
            if child.is_doubted:
                self.doubted += scale * (child.headings + child.body)
            else:
                self.headings += scale * child.headings
                self.clean += scale * child.clean
                self.doubted += scale * child.doubted
            self.n_blocks += scale * child.n_blocks
            self.has_landmark |= child.has_landmark
            self.has_list |= child.has_list
            record_weight += scale * child.body * child.is_records
        if tag in HEADING_TAGS:
            self.headings, self.clean = self.headings + self.clean, 0.0
        self.has_title |= tag == "h1" and not is_constant
        self.is_fixed = is_constant and not self.n_blocks
        self.is_record = self._recurs_as_record()
        self.is_records = (
            self.is_record or record_weight >= RECORD_SHARE * self.body > 0
        )

    def _recurs_as_record(self) -> bool:
        """Return whether this is a repeated container, excluding rows, sections and containers between paragraphs."""
        term, children = self.term, self.children
        if (
            not term.is_repeated
            or term.count == term.n_parents
            or 2 * term.n_amid >= term.count
        ):
            return False
        is_container = self.tag in ("div", "article") or (
            self.tag == "li" and children[0].tag in CONTAINER_TAGS
        )
        return is_container and children[0].tag not in ("h1", "h2", "h3")


def match_page(page: Node, terms: Mapping[int, Term]) -> Match:
    """Match ``page`` against ``terms`` and return the root of the weighted match tree.

    Missing terms are inferred from the page alone. If all of a host's pages are identical, no text counts as constant.
    """
    fallback_terms: dict[int, Term] = {}

    def get_term(path: int) -> Term:
        if path not in terms and not fallback_terms:
            fallback_terms.update(Wrapper().absorb(page).resolved_terms())
        return terms.get(path) or fallback_terms[path]

    root = Match(page, get_term(ROOT))
    queue = [(root, ROOT)]
    for match, path in queue:
        for child in match.node.children:
            child_path = hash_path(child.token, path)
            match.children.append(Match(child, get_term(child_path)))
            queue.append((match.children[-1], child_path))
    for exclude_constants in (True, False):
        for match, _ in reversed(queue):
            match.weigh(exclude_constants)
        if not root.is_fixed:
            break
    return root
