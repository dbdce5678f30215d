"""Extract the main text of web pages by labelling their text blocks with a minimum cut.

A classifier estimates the log-odds that each block is content from its text shape features and markup. The log-odds
set the capacity of the block's edge from the source (content) or to the sink (boilerplate). Consecutive blocks and
siblings are connected by smoothness edges whose capacity decays with distance in the DOM tree. The minimum cut gives
the optimal labelling for the whole page: a short line between two paragraphs is kept, while a sentence surrounded
by menus is dropped.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from phenorisk.functions.draws import uniform
from phenorisk.llm.html_blocks import (
    ARTICLE,
    BOILERPLATE,
    CONTENT,
    UNMARKED,
    Block,
    parse_text_blocks,
)
from phenorisk.llm.html_hints import compute_boilerplate_scores, find_title_index
from phenorisk.llm.min_cut import min_cut_source_side

# Initial logistic regression weights: intercept, log2 word count, link density, final punctuation, notice score.
PRIOR_WEIGHTS = (-4.0, 1.0, -5.0, 0.7, -4.0)
_PRIOR_STRENGTH = 10.0

# In log-odds: the cap on the shape features' contribution, followed by the markup adjustments.
_SHAPE_LOG_ODDS_LIMIT = 3.0
_BOILERPLATE_LOG_ODDS = -10.0
_MAIN_ZONE_LOG_ODDS = 4.0
_PROSE_TAG_LOG_ODDS = 1.0

# Penalty in log-odds for labelling sibling blocks differently, and its multiplier where the markup separates them.
_SMOOTHNESS = 1.75
_CROSS_ZONE_FACTOR = 0.2
_CAPACITY_UNITS = 100

_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_SENTENCE_ENDS = tuple('.!?:"”。')
# Phrases typical of legal and consent notices.
_NOTICE_PHRASES = (
    "©",
    "all rights reserved",
    "cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "subscribe",
    "sign in",
    "sign up",
)
# The notice score saturates at one phrase match per this many words.
_MAX_NOTICE_WORDS = 32


def _extract_shape_features(block: Block) -> tuple[float, ...]:
    """Return a block's features, quantized so that identical vectors can be counted instead of collected."""
    n_words = block.text.count(" ") + 1
    notice_score = (
        round(
            4
            * min(
                1.0,
                sum(map(block.text.lower().count, _NOTICE_PHRASES))
                * _MAX_NOTICE_WORDS
                / n_words,
            )
        )
        / 4
    )
    log_length = min(round(2 * math.log2(n_words)) / 2, 8.0)
    return (
        1.0,
        log_length,
        round(block.link_share, 1),
        float(block.text.endswith(_SENTENCE_ENDS)),
        notice_score,
    )


def _score_blocks(
    blocks: Sequence[Block], weights: Sequence[float]
) -> tuple[np.ndarray, list[float]]:
    """Return each block's shape-based content log-odds and its markup-based boilerplate score in [0, 1]."""
    shape_log_odds = (
        np.array([_extract_shape_features(block) for block in blocks]).reshape(
            -1, len(weights)
        )
        @ weights
    )
    hint_scores = compute_boilerplate_scores(blocks, shape_log_odds > 0)
    return shape_log_odds, [
        1.0 if block.zone == BOILERPLATE else score
        for block, score in zip(blocks, hint_scores)
    ]


def _find_main_zone(
    blocks: Sequence[Block], boilerplate_scores: Sequence[float], title_idx: int | None
) -> int:
    """Return the most specific zone with the title or over 20% of the prose, so teasers alone do not qualify."""
    prose_chars = {ARTICLE: 0.0, CONTENT: 0.0, UNMARKED: 0.0, BOILERPLATE: 0.0}
    for block, boilerplate_score in zip(blocks, boilerplate_scores):
        prose_chars[block.zone] += (
            len(block.text) * (1 - block.link_share) * (1 - boilerplate_score)
        )
    title_zone = (
        None
        if title_idx is None
        or blocks[title_idx].link_share == 1
        or boilerplate_scores[title_idx] == 1
        else blocks[title_idx].zone
    )
    return next(
        (
            zone
            for zone in prose_chars
            if zone == title_zone or 5 * prose_chars[zone] > sum(prose_chars.values())
        ),
        UNMARKED,
    )


def _markup_log_odds(
    blocks: Sequence[Block], boilerplate_scores: Sequence[float]
) -> Iterator[float]:
    title_idx = find_title_index(blocks)
    main_zone = _find_main_zone(blocks, boilerplate_scores, title_idx)
    for idx, (block, boilerplate_score) in enumerate(zip(blocks, boilerplate_scores)):
        # A title often links to its own page.
        non_link_share = (
            1.0 if idx == title_idx and main_zone != UNMARKED else 1 - block.link_share
        )
        main_zone_bonus = (
            _MAIN_ZONE_LOG_ODDS * non_link_share
            if main_zone != UNMARKED or block.tag == "h1"
            else 0.0
        )
        zone_log_odds = (
            -_MAIN_ZONE_LOG_ODDS
            if block.zone < main_zone
            else main_zone_bonus + _PROSE_TAG_LOG_ODDS * (block.tag in _PROSE_TAGS)
        )
        yield (
            1 - boilerplate_score
        ) * zone_log_odds + boilerplate_score * _BOILERPLATE_LOG_ODDS


def _smoothness_edges(
    blocks: Sequence[Block], boilerplate_scores: Sequence[float]
) -> Iterator[tuple[int, int, int]]:
    def build_edge(src: int, dst: int, distance: int) -> tuple[int, int, int]:
        dissimilarity = (
            abs(boilerplate_scores[src] - boilerplate_scores[dst])
            if blocks[src].zone == blocks[dst].zone
            else 1.0
        )
        strength = _SMOOTHNESS * (
            1 - dissimilarity + dissimilarity * _CROSS_ZONE_FACTOR
        )
        return src, dst, round(_CAPACITY_UNITS * strength * (2 / max(2, distance)) ** 2)

    last_child = {}
    for idx, block in enumerate(blocks):
        if idx:
            yield build_edge(idx - 1, idx, block.distance)
        if last_child.get(block.parent, idx - 1) != idx - 1:
            yield build_edge(last_child[block.parent], idx, 3)
        last_child[block.parent] = idx


def extract_page_text(
    html: str | None, weights: Sequence[float] = PRIOR_WEIGHTS
) -> str:
    """Return the text of the blocks on the content side of a page's minimum cut, one block per line."""
    blocks = parse_text_blocks(html)
    if not blocks:
        return ""
    shape_log_odds, boilerplate_scores = _score_blocks(blocks, weights)
    log_odds = shape_log_odds.clip(
        -_SHAPE_LOG_ODDS_LIMIT, _SHAPE_LOG_ODDS_LIMIT
    ) + list(_markup_log_odds(blocks, boilerplate_scores))
    content_mask = min_cut_source_side(
        np.rint(log_odds * _CAPACITY_UNITS).astype(int).tolist(),
        _smoothness_edges(blocks, boilerplate_scores),
    )
    return "\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _extract_training_examples(html: str | None) -> Iterator[dict]:
    """Yield a labelled example for each block that the markup clearly identifies as content or boilerplate."""
    blocks = parse_text_blocks(html)
    for block, boilerplate_score in zip(
        blocks, _score_blocks(blocks, PRIOR_WEIGHTS)[1]
    ):
        if boilerplate_score == 1 or (
            boilerplate_score == 0 and block.zone != UNMARKED
        ):
            yield {
                "shape": _extract_shape_features(block),
                "content": boilerplate_score == 0,
            }


def _extract_training_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"shape": pa.list_(pa.float64()), "content": pa.bool_()})
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [
                row
                for html in batch["html"]
                for row in _extract_training_examples(html.as_py())
            ],
            schema,
        )


def fit_block_classifier(
    pages_df: DataFrame, sample_pages: int = 2000, seed: int = 42
) -> tuple[float, ...]:
    """Fit the content/boilerplate classifier on a sample of about ``sample_pages`` pages from the crawl.

    Blocks marked up as article, menu, footer, etc. provide the training labels; the fitted weights also apply to
    blocks and pages without such markup. Weights are regularized towards ``PRIOR_WEIGHTS``, which is returned if there
    are no examples. Only counts per feature vector and label (under 4,000 rows) are collected to the driver.
    """
    sample_df = pages_df.filter(
        uniform(seed, "block classifier", "page_id", "url") * pages_df.count()
        < sample_pages
    )
    examples_df = sample_df.select("html").mapInArrow(
        _extract_training_batches, "shape array<double>, content boolean"
    )
    examples = sorted(examples_df.groupBy("shape", "content").count().collect())
    prior = np.array(PRIOR_WEIGHTS)
    features = np.array([row["shape"] for row in examples]).reshape(-1, len(prior))
    labels, counts = (
        np.array([row[name] for row in examples], float)
        for name in ("content", "count")
    )

    # Each step minimises a quadratic upper bound of the loss (Jaakkola and Jordan, 2000), so it cannot diverge.
    rhs = features.T @ (counts * (labels - 0.5)) + _PRIOR_STRENGTH * prior
    weights, max_delta = prior, math.inf
    while max_delta > 1e-6:
        margins = np.maximum(np.abs(features @ weights), 1e-9)
        curvature = (
            features.T * counts * np.tanh(margins / 2) / (2 * margins)
        ) @ features
        new_weights = np.linalg.solve(
            curvature + _PRIOR_STRENGTH * np.eye(len(prior)), rhs
        )
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    return tuple(weights.round(3).tolist())


def extract_main_text(
    pages_df: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments. Null, empty
    or all-boilerplate pages produce an empty string, and malformed HTML is parsed on a best-effort basis. Ties go to
    the labelling that keeps the fewest blocks. Rows are processed independently, so duplicates and null ids or URLs
    are preserved. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    @arrow_udf("string")
    def extract_text_udf(html_column: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), weights) for html in html_column],
            pa.string(),
        )

    return pages_df.select("page_id", "url", extract_text_udf("html").alias("text"))
