"""Separate a page's main content from boilerplate, using per-host page counts for each block.

Repeated text is the primary signal. It identifies the text unique to the page, which locates the
main content, and the blocks it covers are removed. Remaining unique blocks are dropped if the page
structure puts them outside the main content, e.g. comments and boilerplate found on no other page.

Tags and names are only hints for locating the main content. They never cause an element that
contains it to be removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pageweave.llm.markup import (
    ARTICLE,
    BOX,
    FURNITURE,
    MAIN,
    MENU,
    SECTION,
    SUSPECT,
    Page,
)
from pageweave.llm.sections import significance_threshold

# Block labels: retained, covered by repeated text, or unique but outside the main content.
KEPT, REPEATED, MISPLACED = range(3)
# Factor by which each markup hint scales a text's weight up or down.
HINT_WEIGHT = 4

_OUTSIDE, _FRINGE, _CORE = range(3)
# Bit flags for markup that declares main content, in ascending order of priority.
_HEADLINE_FLAG = 1
_STORY_FLAGS = {ARTICLE: 2, MAIN: 4}


class RepeatRule(NamedTuple):
    """Thresholds for classifying a block as boilerplate.

    A block is boilerplate if `coverage` of its words lie in repeats of at least `tokens` tokens.
    A repeat must occur on `pages` distinct pages. Articles quote one another, so within the main
    content it must also occur on significantly more than `story_share` of the pages of the host or
    of a URL directory of the page, or else open or close an element on every page. A block's start
    and end also count as tokens.
    """

    tokens: int = 6
    coverage: float = 0.8
    pages: int = 2
    story_share: float = 0.6


class MarkupHints:
    """Per-node content signals derived from the markup alone.

    `claims` holds the content flags of a node and its descendants, and `around` those of the node
    and its ancestors. `trust` is a multiplier for its text weight. It is 0 for boilerplate elements
    when content elsewhere on the page is declared at least as strongly.
    """

    def __init__(self, page: Page) -> None:
        nodes = page.nodes
        self.around = [_STORY_FLAGS.get(node.role, 0) for node in nodes]
        self.claims = self.around.copy()
        self.trust = [1.0] * len(nodes)
        for block in page.blocks:
            if block.element == "h1":
                self.claims[block.node] |= _HEADLINE_FLAG
        trusted_flags = self.claims.copy()
        for node_id in range(len(nodes) - 1, 0, -1):
            parent, _, boilerplate_level, _ = nodes[node_id]
            self.claims[parent] |= self.claims[node_id]
            trusted_flags[parent] |= (
                trusted_flags[node_id] if boilerplate_level < FURNITURE else 0
            )
        for node_id, (parent, _, boilerplate_level, _) in enumerate(nodes):
            self.around[node_id] |= self.around[parent]
            factor = HINT_WEIGHT if self.around[node_id] != self.around[parent] else 1
            if boilerplate_level >= FURNITURE:
                competing_flags = trusted_flags[0] & ~self.around[parent]
                factor *= (
                    self.claims[node_id] > competing_flags
                    or not (competing_flags or boilerplate_level == MENU)
                ) / HINT_WEIGHT
            self.trust[node_id] = self.trust[parent] * factor


def _compute_text_weights(
    page: Page, page_counts: Sequence[int], hints: MarkupHints
) -> list[float]:
    """Return the length of each node's direct text, discounted for repetition and links."""
    weights = [0.0] * len(page.nodes)
    for (text, _, node_id, is_link), page_count in zip(page.blocks, page_counts):
        # Declared content that is also on other pages is more often republished than a template.
        repeat_penalty = page_count**0.5 if hints.around[node_id] else page_count
        weights[node_id] += (
            len(text) / repeat_penalty / (HINT_WEIGHT**2 if is_link else 1)
        )
    return weights


def _expand_to_siblings(
    page: Page, content_root: int, weights: Sequence[float], hints: MarkupHints
) -> set[int]:
    """Return `content_root` and the adjacent siblings that appear to continue its content."""
    nodes, subtree_weights = page.nodes, list(weights)
    if not content_root or (
        nodes[content_root].role != ARTICLE
        and hints.claims[content_root] & _HEADLINE_FLAG
    ):
        return {content_root}
    for node_id in range(len(nodes) - 1, 0, -1):
        subtree_weights[nodes[node_id].parent] += subtree_weights[node_id]

    def is_continuation(node_id: int) -> bool:
        is_substantial = (
            nodes[content_root].style
            or 2 * subtree_weights[node_id] >= subtree_weights[content_root]
        )
        return nodes[node_id] == nodes[content_root] and is_substantial

    def is_content_sibling(node_id: int) -> bool:
        parent, _, boilerplate_level, _ = nodes[node_id]
        return (
            parent == nodes[content_root].parent
            and boilerplate_level < FURNITURE
            and subtree_weights[node_id] > 0
        )

    scan_ranges = range(content_root - 1, 0, -1), range(content_root + 1, len(nodes))
    return {content_root}.union(
        *(
            takewhile(is_continuation, filter(is_content_sibling, node_ids))
            for node_ids in scan_ranges
        )
    )


def _assign_zones(
    page: Page, anchor: int, weights: Sequence[float], hints: MarkupHints
) -> list[int]:
    """Return each block's zone relative to the main content around the `anchor` node.

    Content declared in the markup spans its whole element. Undeclared content includes the blocks
    before it as its fringe and ends at its last paragraph; later containers hold comments and
    similar text.
    """
    blocks, nodes = page
    ancestors = [anchor]
    while ancestors[-1]:
        ancestors.append(nodes[ancestors[-1]].parent)
    declared_roots = [
        n for role in (ARTICLE, MAIN) for n in ancestors if nodes[n].role == role
    ]
    content_root = (
        declared_roots[0]
        if declared_roots
        else next(n for n in ancestors if nodes[n].role != SECTION)
    )
    content_nodes = _expand_to_siblings(page, content_root, weights, hints)
    protected_nodes = set(ancestors)

    zones = [_OUTSIDE if declared_roots else _FRINGE] * len(nodes)
    for node_id, (parent, role, boilerplate_level, _) in enumerate(nodes):
        is_separate_container = role == BOX and not declared_roots
        if node_id in content_nodes or node_id in protected_nodes:
            zones[node_id] = _CORE if node_id in content_nodes else zones[parent]
        elif boilerplate_level >= FURNITURE or role == ARTICLE:
            zones[node_id] = _OUTSIDE
        else:
            zones[node_id] = min(
                zones[parent],
                (
                    _FRINGE
                    if is_separate_container or boilerplate_level == SUSPECT
                    else _CORE
                ),
            )
        if (
            parent in content_nodes
            and zones[node_id] != _OUTSIDE
            and not is_separate_container
        ):
            content_nodes.add(node_id)

    # If the page uses divs as paragraphs, the anchor's matching siblings are paragraphs too.
    div_only_nodes = {block.node for block in blocks} - {
        b.node for b in blocks if b.element != "div"
    }
    if anchor in div_only_nodes:
        content_nodes.update(
            node_id for node_id in div_only_nodes if nodes[node_id] == nodes[anchor]
        )
    last_content_index = max(
        index for index, block in enumerate(blocks) if block.node in content_nodes
    )
    return [
        zones[block.node] if index <= last_content_index else _OUTSIDE
        for index, block in enumerate(blocks)
    ]


def classify_blocks(
    page: Page,
    page_counts: Sequence[int],
    edge_counts: Sequence[int],
    n_pages: int,
    rule: RepeatRule,
) -> list[int]:
    """Label each block as `KEPT`, `REPEATED` or `MISPLACED`.

    For each block, `page_counts` gives how many of the `n_pages` pages contain it, and
    `edge_counts` how many have it at the start or end of an element.
    """
    hints = MarkupHints(page)
    weights = _compute_text_weights(page, page_counts, hints)
    scores = [
        weight * trust * (HINT_WEIGHT if flags & _HEADLINE_FLAG else 1)
        for weight, trust, flags in zip(weights, hints.trust, hints.claims)
    ]
    anchor = scores.index(max(scores))
    zones = (
        _assign_zones(page, anchor, weights, hints)
        if scores[anchor]
        else [_OUTSIDE] * len(page_counts)
    )

    # Pages that share the headline, or all content blocks, are versions of one page and count once.
    core_indices = [index for index, zone in enumerate(zones) if zone == _CORE]
    headline_indices = [
        index for index in core_indices if page.blocks[index].element == "h1"
    ]
    n_versions = min(
        (page_counts[index] for index in headline_indices or core_indices), default=1
    )
    if (
        n_versions >= rule.story_share * n_pages
        and not hints.claims[anchor] | hints.around[anchor]
    ):
        n_versions = 1
    min_significant_pages = significance_threshold(
        rule.story_share, max(1, n_pages - n_versions + 1)
    )
    repeat_threshold = n_versions - 1 + max(rule.pages, min_significant_pages)
    edge_threshold = max(n_versions - 1 + rule.pages, n_pages)

    labels = []
    for block, page_count, edge_count, zone in zip(
        page.blocks, page_counts, edge_counts, zones
    ):
        if zone == _CORE or (zone == _FRINGE and block.element == "h1"):
            is_repeated = (
                page_count >= repeat_threshold
                or min(page_count, edge_count) >= edge_threshold
            )
            is_content = True
        else:
            is_repeated = page_count >= rule.pages
            is_content = zone == _FRINGE and not block.is_link
        labels.append(REPEATED if is_repeated else KEPT if is_content else MISPLACED)
    return labels
