"""URL filtering with a small set of host and path rules and a blocklist of any size, using only built-in functions.

Most pages are not on the blocklist, so a blocked Bloom filter of the list is broadcast to avoid shuffling them. All
bits for a URL fall in one 512-bit block, so a membership test takes one lookup and eight bit masks. Only candidate
matches go through an exact hash join, which removes the false positives.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from phenorisk.llm.text import ascii_lower, null_to_empty
from phenorisk.operators.skew import auto_salted_join
from phenorisk.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

# Caps the broadcast bitset at 64 MB, enough for 33 million URLs. A longer list only raises the false positive rate.
MAX_BLOCKS = 2**20

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid)(=|$)"

_BLOCK_WORDS = 8
# 16 bits per URL gives a false positive rate of about 0.1%.
_URLS_PER_BLOCK = 32


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group_index)


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``, or "" if there is none."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Return the URL path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, duplicate and trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``name`` and ``verdict`` of the longest rule matching the ``host`` and ``path`` columns, or null."""
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r.host)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {verdict!r}.")
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(path)
        cases.append(
            when(
                is_match,
                struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def bloom_probe(
    probe_df: DataFrame, build_df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Add ``possible_hit`` to ``probe_df`` by testing ``key`` against a Bloom filter built from ``build_df``.

    The flag is true for every non-null key in ``build_df`` and for a small number of false positives.
    """
    block_count = min(max_blocks, max(1, math.ceil(build_df.count() / _URLS_PER_BLOCK)))
    hash_columns = {
        "_block": pmod(xxhash64(key), block_count),
        "_bits": xxhash64(key, lit(1)),
    }
    # Each word in the block uses six bits of the hash to select its bit.
    masks = {
        f"_word{i}": expr(f"shiftleft(1L, int(shiftright(_bits, {6 * i}) & 63))")
        for i in range(_BLOCK_WORDS)
    }

    blocks_df = (
        build_df.withColumns(hash_columns)
        .groupBy("_block")
        .agg(*(bit_or(m).alias(word) for word, m in masks.items()))
    )
    all_bits_set = reduce(
        and_, (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    joined_df = probe_df.withColumns(hash_columns).join(
        broadcast(checkpoint(blocks_df)), "_block", "left"
    )
    possible_hit = coalesce(all_bits_set & col(key).isNotNull(), lit(False))
    return joined_df.select(*probe_df.columns, possible_hit.alias("possible_hit"))


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` for each page.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when
    ``blocklist_df`` contains a ``url`` with the same canonical form. URLs that are null or lack ``://`` have an empty
    host and path and are allowed. In the blocklist, such URLs are ignored, as are duplicates. URLs are never
    truncated. Duplicate pages and null ids are preserved, and other columns are ignored. Empty input produces empty
    output, and an empty blocklist blocks nothing.
    """
    canonical_column = canonical_url("url").alias("canonical_url")
    blocked_urls_df = checkpoint(
        blocklist_df.select(canonical_column).distinct()
    ).dropna()
    parsed_df = pages_df.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        canonical_column,
    )
    probed_df = checkpoint(
        bloom_probe(parsed_df, blocked_urls_df, "canonical_url", max_blocks)
    )

    lookup_df = blocked_urls_df.withColumn("listed", lit(True)).hint("shuffle_hash")
    candidates_df = auto_salted_join(
        probed_df.filter("possible_hit"), lookup_df, "canonical_url", "page_id"
    )
    combined_df = candidates_df.unionByName(
        probed_df.filter("NOT possible_hit"), allowMissingColumns=True
    )

    is_listed = col("listed").isNotNull()
    return combined_df.withColumn("rule", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "canonical_url",
        is_listed.alias("listed"),
    )
