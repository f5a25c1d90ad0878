"""Union-free regular expressions over page tokens, inferred by alignment (based on Crescenzi et al., 2001).

A wrapper is initialised from one page and generalised with each additional page or wrapper. Text that differs becomes
a slot. Tokens missing from one side become optional. Tokens that repeat, or that the two sides order differently, are
merged into a repeated group. Each token is unique among its siblings, so matching never has to backtrack.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple, TypeVar

from xxhash import xxh64_intdigest

from itemlake.llm.html_tokens import TEXT, Node, Token

Part = TypeVar("Part")

ROOT = 0
COUNTS = ("count", "n_parents", "n_pages", "n_amid", "chars")


class TokenGroup(NamedTuple):
    """A single token, or a group of tokens that are ``repeated`` together."""

    tokens: tuple[Token, ...]
    repeated: bool = False


@dataclass(eq=False, slots=True)
class Term:
    """The subexpression for the content between a token's tags, with its match statistics.

    The term matched ``count`` times on ``n_pages`` pages, ``n_amid`` times with a later sibling paragraph. It occurred
    in ``n_parents`` matches of its parent term, and is optional if the parent matched more often. It is a slot unless
    ``constant`` holds the hash of the only text observed. ``chars`` is the total number of non-link characters.
    """

    count: int = 0
    n_parents: int = 0
    n_pages: int = 0
    n_amid: int = 0
    chars: int = 0
    constant: int | None = None
    is_repeated: bool = False
    groups: list[TokenGroup] = field(default_factory=list)

    def generalise(self, constant: int | None, groups: list[TokenGroup]) -> None:
        self.constant = (
            constant if not self.count or constant == self.constant else None
        )
        self.groups = align_groups(self.groups, groups)


class Wrapper:
    """A page template with ``terms`` keyed by a hash of parent path and token, so key size is independent of depth."""

    def __init__(self, terms: dict[int, Term] | None = None):
        self.terms = terms or {}

    def absorb(self, page: Node) -> "Wrapper":
        """Generalise this wrapper in place so that it also matches ``page``."""
        seen_paths = set()
        stack = [(page, ROOT, True, False)]
        while stack:
            node, path, is_first, precedes_paragraph = stack.pop()
            tokens = [child.token for child in node.children]
            term = self._term(path)
            term.generalise(node.digest >> 1, group_repeated_tokens(tokens))
            term.count += 1
            term.n_parents += is_first
            term.n_pages += path not in seen_paths
            term.n_amid += precedes_paragraph
            term.chars += node.chars - node.link_chars
            seen_paths.add(path)
            paths, has_paragraph_after = {}, False
            for child in reversed(node.children):
                is_new = child.token not in paths
                child_path = paths[child.token] = (
                    hash_path(child.token, path) if is_new else paths[child.token]
                )
                stack.append((child, child_path, is_new, has_paragraph_after))
                has_paragraph_after |= child.token.tag == "p"
        return self

    def merge(self, other: "Wrapper") -> "Wrapper":
        """Generalise this wrapper in place so that it also matches everything ``other`` matches."""
        for path, other_term in other.terms.items():
            term = self._term(path)
            term.generalise(other_term.constant, other_term.groups)
            for name in COUNTS:
                setattr(term, name, getattr(term, name) + getattr(other_term, name))
        return self

    def resolved_terms(self) -> dict[int, Term]:
        """Set ``is_repeated`` on each term that was aligned into a repeated group, and return all terms."""
        for path, term in self.terms.items():
            for token in (
                token
                for group in term.groups
                if group.repeated
                for token in group.tokens
            ):
                self.terms[hash_path(token, path)].is_repeated = True
        return self.terms

    def pattern(self) -> str:
        """Render the wrapper in regular expression notation, with ``#slot`` and ``#constant`` for text nodes."""
        fragments = []
        stack = [ROOT] if self.terms else []
        while stack:
            if isinstance(part := stack.pop(), str):
                fragments.append(part)
            else:
                stack += reversed(list(self._notation(part)))
        return "".join(fragments)

    def to_json(self) -> str:
        rows = (
            [
                path,
                *(getattr(term, name) for name in COUNTS),
                term.constant,
                term.groups,
            ]
            for path, term in self.terms.items()
        )
        return json.dumps(list(rows), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Wrapper":
        def parse_group(tokens: list, repeated: bool) -> TokenGroup:
            return TokenGroup(tuple(Token(*token) for token in tokens), repeated)

        rows = json.loads(text)
        return cls(
            {
                path: Term(*rest, groups=[parse_group(*raw) for raw in groups])
                for path, *rest, groups in rows
            }
        )

    def _term(self, path: int) -> Term:
        return self.terms.get(path) or self.terms.setdefault(path, Term())

    def _notation(self, path: int) -> Iterator[str | int]:
        """Yield the fragments of one term's pattern, with paths as placeholders for its child terms."""
        for tokens, repeated in self.terms[path].groups:
            yield "(" * repeated
            for token in tokens:
                term = self.terms[child_path := hash_path(token, path)]
                is_optional = len(tokens) > 1 or term.n_parents < self.terms[path].count
                label = (
                    f"{token.tag} {token.name}"
                    if token.name[:1].isalnum()
                    else token.tag
                )
                text = "#slot" if term.constant is None else "#constant"
                yield "(" * is_optional
                yield from (
                    [text]
                    if token == TEXT
                    else [f"<{label}>", child_path, f"</{token.tag}>"]
                )
                yield ")?" * is_optional
            yield ")+" * repeated


def hash_path(token: Token, parent_path: int) -> int:
    return (
        xxh64_intdigest(
            f"{token.tag} {token.variant} {token.name}".encode(), parent_path
        )
        >> 1
    )


def distinct_paths(page: Node) -> list[int]:
    """Return the distinct path hashes of a page's nodes."""
    queue = [(page, ROOT)]
    for node, path in queue:
        queue += [(child, hash_path(child.token, path)) for child in node.children]
    return list({path for _, path in queue})


def group_repeated_tokens(tokens: list[Token]) -> list[TokenGroup]:
    """Group sibling tokens, placing everything between two occurrences of a token in that token's repeated group."""
    if len(tokens) == 1:
        return [TokenGroup((tokens[0],))]
    last_index = {token: i for i, token in enumerate(tokens)}
    groups, start, end = [], 0, 0
    for i, token in enumerate(tokens):
        end = max(end, last_index[token])
        if i == end:
            groups.append(
                TokenGroup(tuple(dict.fromkeys(tokens[start : end + 1])), end > start)
            )
            start = i + 1
    return groups


def align_groups(left: list[TokenGroup], right: list[TokenGroup]) -> list[TokenGroup]:
    """Align two group sequences, resolving mismatches so that the result matches everything either input matches."""
    if left == right:
        return left
    left_index, right_index = (
        {t: k for k, group in enumerate(side) for t in group.tokens}
        for side in (left, right)
    )
    aligned, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        if i < len(left) and right_index.keys().isdisjoint(left[i].tokens):
            aligned.append(left[i])
            i += 1
        elif j < len(right) and left_index.keys().isdisjoint(right[j].tokens):
            aligned.append(right[j])
            j += 1
        else:
            # Consume groups from both sides until none of their tokens occurs later in either sequence.
            consumed, last_i, last_j = [], i, j
            while i <= last_i or j <= last_j:
                next_groups = left[i : last_i + 1] + right[j : last_j + 1]
                consumed, i, j = consumed + next_groups, last_i + 1, last_j + 1
                for token in (token for group in next_groups for token in group.tokens):
                    last_i = max(last_i, left_index.get(token, 0))
                    last_j = max(last_j, right_index.get(token, 0))
            tokens = tuple(
                dict.fromkeys(token for group in consumed for token in group.tokens)
            )
            aligned.append(
                TokenGroup(
                    tokens, len(tokens) > 1 or any(group.repeated for group in consumed)
                )
            )
    return aligned


def tree_reduce(combine: Callable[[Part, Part], Part], parts: Iterable[Part]) -> Part:
    """Combine adjacent partial results of equal size, to avoid traversing a growing accumulator for every part."""
    stack = []
    for part in parts:
        size = 1
        while stack and stack[-1][0] == size:
            size, part = 2 * size, combine(stack.pop()[1], part)
        stack.append((size, part))
    return reduce(combine, (part for _, part in stack))
