"""Near-duplicate document detection using SimHash and an exact, tiled Hamming distance search.

Flipping a bit changes the population count (popcount) by one, so fingerprints whose popcounts differ by more than
the radius cannot match. Distinct fingerprints are bucketed into tiles by popcount, only tile pairs within the radius
become candidates, and each candidate pair is compared exhaustively using XOR and popcount.

A single popcount over all 64 bits would leave a third of all pairs as candidates. The same bound holds for the sum of
per-segment popcount differences, so fingerprints are split into segments. The segment count grows with the corpus to
keep tile sizes roughly constant. No edges are missed, regardless of the segment count.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from phenorisk.llm.components import connected_components, build_spanning_forest
from phenorisk.llm.text import null_to_empty
from phenorisk.operators.skew import auto_salted_join
from phenorisk.sources.scratch import checkpoint

_BITS = 64
_SEED = 42
_MAX_SEGMENTS = 21

# Cost of shuffling one fingerprint and of setting up one tile pair, in units of fingerprint comparisons.
_SENDING_COST, _PAIR_COST = 100, 20_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()


def compute_fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint``, a signed 64-bit integer, for each row.

    ASCII letters are lowercased, and a bit is set if it is set in the XXH64 hash of more than half of the word
    shingles, including duplicates. A text shorter than ``shingle_words`` words forms a single shingle. Null texts and
    texts without words have fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return docs_df.select(
        "doc_id", fingerprint(null_to_empty("text").cast("binary")).alias("fingerprint")
    )


def _segment_bounds(segment_count: int) -> list[tuple[int, int]]:
    return list(pairwise(_BITS * i // segment_count for i in range(segment_count + 1)))


def choose_segment_count(distinct_count: int, radius: int) -> int:
    """Return the lowest-cost segment count. More segments mean smaller tiles, but more neighbours per tile."""

    def estimate_cost(count: int) -> float:
        neighbour_count = sum(
            2**k * math.comb(count, k) * math.comb(radius, k) for k in range(radius + 1)
        )
        widths = [end - start for start, end in _segment_bounds(count)]
        bucket_size = max(
            1.0,
            distinct_count
            * math.prod(math.comb(2 * width, width) / 4**width for width in widths),
        )
        return neighbour_count * (
            bucket_size + _SENDING_COST + _PAIR_COST / bucket_size
        )

    return min(range(1, _MAX_SEGMENTS + 1), key=estimate_cost)


def _compare_tiles(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_numpy_rows(list_array: pa.ListArray) -> list[np.ndarray]:
        values = list_array.values.to_numpy()
        return [
            values[start:end]
            for start, end in pairwise(list_array.offsets.to_numpy().tolist())
        ]

    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for bits, nodes, other_bits, other_nodes in zip(
            *map(to_numpy_rows, batch.columns)
        ):
            within_radius = (
                np.bitwise_count(
                    bits.view(np.uint64)[:, None] ^ other_bits.view(np.uint64)
                )
                <= radius
            )
            if within_radius.any():
                indices, other_indices = np.divmod(
                    np.flatnonzero(within_radius), len(other_bits)
                )
                edges.append(
                    build_spanning_forest(
                        np.stack([nodes[indices], other_nodes[other_indices]])
                    )
                )
        yield pa.record_batch(
            list(build_spanning_forest(np.hstack(edges))), names=["node", "other"]
        )


def find_near_duplicate_edges(
    distinct_df: DataFrame, radius: int, segment_count: int, tile_size: int
) -> DataFrame:
    """Return edges that connect all nodes whose fingerprints are within Hamming distance ``radius``.

    ``distinct_df`` must have ``fingerprint`` and ``node`` columns. Each task emits a spanning forest of its matches
    rather than every matching pair.
    """
    # Encode the segment popcounts as digits of one bucket key, so buckets within the radius are at fixed offsets.
    place_values = [
        (math.ceil(_BITS / segment_count) + 1) ** i for i in range(segment_count)
    ]
    bucket_key = sum(
        bit_count(
            shiftrightunsigned(shiftleft("fingerprint", start), _BITS - end + start)
        ).cast("long")
        * place_value
        for (start, end), place_value in zip(
            _segment_bounds(segment_count), place_values
        )
    )
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * place_value
            for offset in offsets
            for place_value in place_values
            for sign in (1, -1)
        }
    forward_offsets = expr(
        "array({})".format(
            ", ".join(f"{offset}L" for offset in sorted(offsets) if offset >= 0)
        )
    )

    # Hash-partition each popcount bucket into as many tiles as its size requires.
    bucketed_df = distinct_df.withColumn("counts", bucket_key)
    tile_counts_df = checkpoint(
        bucketed_df.groupBy("counts").agg(ceil(F.count("*") / tile_size).alias("tiles"))
    )
    tile = struct("counts", pmod(xxhash64("fingerprint"), "tiles").alias("part")).alias(
        "tile"
    )
    tiles = auto_salted_join(bucketed_df, tile_counts_df, "counts", "node").groupBy(
        tile
    )
    tiles = checkpoint(
        tiles.agg(collect_list(struct("fingerprint", "node")).alias("members"))
    )
    tiles = tiles.select(
        "tile",
        col("members.fingerprint").alias("bits"),
        col("members.node").alias("nodes"),
    )

    tile_ids_df = tile_counts_df.select(
        "counts", explode(sequence(lit(0), col("tiles") - 1)).alias("part")
    )
    tile_id = struct("counts", "part")
    probes_df = tile_ids_df.select(
        tile_id.alias("tile"), explode(forward_offsets).alias("difference")
    )
    probes_df = probes_df.select(
        "tile", (col("tile.counts") + col("difference")).alias("counts")
    )
    pairs_df = probes_df.join(
        tile_ids_df.select("counts", tile_id.alias("other")), "counts"
    ).filter(col("tile") <= col("other"))
    joined_df = pairs_df.join(tiles, "tile").join(
        tiles.toDF("other", "other_bits", "other_nodes"), "other"
    )
    candidates_df = joined_df.select("bits", "nodes", "other_bits", "other_nodes")
    return candidates_df.mapInArrow(
        partial(_compare_tiles, radius), "node long, other long"
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    radius: int = 2,
    segment_count: int | None = None,
    tile_size: int = 512,
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id`` and ``fingerprint``.

    ``segment_count`` and ``tile_size`` only tune performance and do not affect the result.
    """
    fingerprints_df = checkpoint(fingerprints_df)
    # Deduplicate fingerprints so each is compared once, using its minimum doc_id as the node id.
    distinct_df = checkpoint(
        fingerprints_df.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"))
    )
    segment_count = segment_count or choose_segment_count(distinct_df.count(), radius)
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, radius, segment_count, tile_size)
    )

    min_doc_id = coalesce("component", "node").alias("component_id")
    lookup_df = distinct_df.join(components_df, "node", "left").select(
        "fingerprint", min_doc_id
    )
    component_id = when(col("doc_id").isNotNull(), col("component_id")).alias(
        "component_id"
    )
    return auto_salted_join(fingerprints_df, lookup_df, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", component_id
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints within Hamming distance ``radius`` are connected, and grouping is transitive. Texts are never
    truncated. Null and empty texts have fingerprint 0 and are matched like any other; tied bit votes resolve to 0.
    Rows that share an id are treated as duplicates of one document and are all returned. Rows with a null id create
    no edges and have a null component. Other columns are ignored, and empty input produces empty output.
    """
    return group_fingerprints(compute_fingerprints(docs_df, shingle_words), radius)


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row, with all columns, for the minimum id in each near-duplicate group. Rows with a null id are kept."""
    groups_df = find_near_duplicate_groups(docs_df, shingle_words, radius)
    canonical_ids_df = groups_df.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    retained_df = docs_df.select("doc_id", struct("*").alias("row")).join(
        canonical_ids_df, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    deduplicated_df = (
        retained_df.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .select("row.*")
    )
    return deduplicated_df.union(docs_df.filter(col("doc_id").isNull()))
