"""Score text blocks as boilerplate based on the names of their enclosing elements.

A name like "sidebar" is as likely to mark a layout with a sidebar as the sidebar itself, so the element's contents
are used to disambiguate. An article starts with its title and opening prose, so a hint enclosing both is ignored.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from phenorisk.llm.html_blocks import BOILERPLATE, HEADER_NAMES, Block, Hint

# A hint is discounted by its coverage of the opening prose raised to this power, so up to 50% has little effect.
_HINT_DECAY_EXPONENT = 3


def _iter_enclosing_hints(block: Block) -> Iterator[Hint]:
    hint = block.hint
    while hint:
        yield hint
        hint = hint.outer


def find_title_index(blocks: Sequence[Block]) -> int | None:
    """Return the title ``h1``'s index, if any, preferring no plain hint, a more specific zone, then low link density."""

    def sort_key(idx: int) -> tuple[bool, int, float]:
        block = blocks[idx]
        return (
            block.hint is not None and block.hint.is_plain,
            -block.zone,
            block.link_share,
        )

    h1_indices = (
        idx
        for idx, block in enumerate(blocks)
        if block.tag == "h1" and block.zone != BOILERPLATE
    )
    return min(h1_indices, key=sort_key, default=None)


def compute_boilerplate_scores(
    blocks: Sequence[Block], is_prose: Sequence[bool]
) -> list[float]:
    """Return a score in [0, 1] for each block: the maximum strength of its enclosing hints."""
    title_idx = find_title_index(blocks)
    body_indices = range(0 if title_idx is None else title_idx + 1, len(blocks))
    prose_blocks = [
        blocks[idx]
        for idx in body_indices
        if is_prose[idx] and blocks[idx].zone != BOILERPLATE
    ]
    # Halve the weight of each successive prose block so that a long comment thread cannot outweigh the article.
    coverage, total_weight, weight = Counter(), 0.0, 1.0
    for block in prose_blocks:
        if total_weight + weight == total_weight:
            break
        coverage.update(
            dict.fromkeys(
                {hint.words for hint in _iter_enclosing_hints(block)} or [None], weight
            )
        )
        total_weight, weight = total_weight + weight, weight / 2

    title_hints = (
        set() if title_idx is None else set(_iter_enclosing_hints(blocks[title_idx]))
    )
    opening_hints = (
        set(_iter_enclosing_hints(prose_blocks[0])) if prose_blocks else set()
    )
    opening_keywords = {hint.words for hint in opening_hints}

    def compute_strength(hint: Hint) -> float:
        if hint in title_hints and (
            hint in opening_hints or hint.words == HEADER_NAMES
        ):
            return 0.0
        # A plain hint like "comments" keeps its full weight even when the title has no article text below it.
        if not total_weight or (hint.is_plain and title_idx is not None):
            return hint.weight
        # If the hint covers the opening prose, the only other candidate for the article is prose with no hints.
        candidate_weight = (
            coverage[hint.words] + coverage[None]
            if hint.words in opening_keywords
            else total_weight
        )
        return hint.weight * (
            1 - (coverage[hint.words] / candidate_weight) ** _HINT_DECAY_EXPONENT
        )

    max_strength = {None: 0.0}
    for block in blocks:
        unscored_hints, hint = [], block.hint
        while hint not in max_strength:
            unscored_hints.append(hint)
            hint = hint.outer
        for hint in reversed(unscored_hints):
            max_strength[hint] = max(max_strength[hint.outer], compute_strength(hint))
    return [max_strength[block.hint] for block in blocks]
