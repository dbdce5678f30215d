"""Cross-document substring deduplication using a prefix-partitioned suffix tree.

The suffix tree of a corpus is too large for one task, but the subtree under a sufficiently long prefix fits in memory
(Mansour et al., "ERA", 2011). The algorithm has four steps:

1. Count prefixes and extend the frequent ones until they can be packed into groups that fit in memory.
2. Shuffle each suffix to its prefix group. Each task first prunes its local tree map-side, so it emits a passage only
   once, regardless of how many copies it holds.
3. Build the subtrees of each group. The leaves of a deep internal node are the occurrences of one passage, and all
   except those in the earliest document are duplicates.
4. Merge consecutive duplicate spans within each document into maximal repeats.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from phenorisk.llm.shuffles import checkpoint_and_release, bind_group_function
from phenorisk.llm.suffix_tree import (
    CHECKSUM,
    LEAF_ROWS,
    LETTER_BITS,
    PATH,
    PATH_LETTERS,
    SPAN_ROWS,
    Packer,
    build_suffix_leaves,
    merge_spans,
    prune_repeats,
)
from phenorisk.llm.text import lengths_to_offsets, slice_batches, split_words
from phenorisk.operators.skew import balanced_key_count, get_shuffle_partitions

# Bounds the driver's prefix table and caps the group table at 32 MB. Beyond this limit, groups get larger instead.
MAX_GROUPS = 2**22

_SLICE_BYTES = 4 * 2**20
_MIN_GROUP_LEAVES = 2**15
_GROUPS_PER_TASK = 8
_FIRST_PREFIX_LETTERS = 3
# Budget of new counters per pass. Frequent prefixes are extended by as many letters as it allows, and at least one.
_COUNTERS_PER_PASS = 2**20

_PIECE_SCHEMA = "group long, leaves binary, repeats binary"
_SPAN_SCHEMA = "doc_id long, start long, length long"


def _build_local_trees(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        leaves = build_suffix_leaves(
            batch["doc_id"].to_numpy(), batch["text"], min_words
        )
        if leaves.size:
            yield prune_repeats(leaves, min_words)


def _count_leaves(
    prefixes: Broadcast, min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(prefixes.value), np.int64)
    for leaves, _ in _build_local_trees(batches, min_words):
        np.add.at(
            counts, np.searchsorted(prefixes.value, leaves[PATH], side="right") - 1, 1
        )
    yield pa.record_batch(
        {"prefix": np.flatnonzero(counts), "leaves": counts[counts > 0]}
    )


def compute_prefix_boundaries(
    texts_df: DataFrame, min_words: int, group_leaves: int
) -> np.ndarray:
    """Return the lower-bound path of each group.

    A group is a contiguous range of variable-length prefixes with fewer than ``2 * group_leaves`` leaves.
    """

    def enumerate_extensions(base_length: int, extra_letters: int) -> np.ndarray:
        return np.arange(1 << (LETTER_BITS * extra_letters)) << (
            LETTER_BITS * (PATH_LETTERS - base_length - extra_letters)
        )

    # A prefix is encoded as the smallest path in its subtree.
    prefix_length = _FIRST_PREFIX_LETTERS
    prefixes = enumerate_extensions(0, _FIRST_PREFIX_LETTERS)
    while True:
        prefixes_bc = texts_df.sparkSession.sparkContext.broadcast(prefixes)
        partial_counts_df = texts_df.mapInArrow(
            partial(_count_leaves, prefixes_bc, min_words), "prefix long, leaves long"
        )
        totals = (
            partial_counts_df.groupBy("prefix")
            .agg(F.sum("leaves").alias("leaves"))
            .toArrow()
        )
        prefixes_bc.unpersist()
        counts = np.zeros(len(prefixes), np.int64)
        counts[totals["prefix"].to_numpy()] = totals["leaves"].to_numpy()

        balanced_size = max(
            _MIN_GROUP_LEAVES, counts.sum() // balanced_key_count(texts_df)
        )
        target_size = max(
            min(group_leaves, balanced_size), counts.sum() // MAX_GROUPS + 1
        )
        is_frequent = counts > target_size
        if prefix_length == PATH_LETTERS or not is_frequent.any():
            return prefixes[
                np.diff(lengths_to_offsets(counts)[:-1] // target_size, prepend=-1) > 0
            ]
        letter_budget = (
            int(np.log2(_COUNTERS_PER_PASS / is_frequent.sum())) // LETTER_BITS
        )
        extra_letters = min(max(1, letter_budget), PATH_LETTERS - prefix_length)
        extended_prefixes = prefixes[is_frequent, None] + enumerate_extensions(
            prefix_length, extra_letters
        )
        prefix_length = prefix_length + extra_letters
        prefixes = np.sort(np.append(prefixes[~is_frequent], extended_prefixes))


def _span_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(spans), names=["doc_id", "start", "length"])


@dataclass(frozen=True)
class _LeafRouter:
    """Routes leaves to their prefix groups as compressed chunks, using a multi-stage shuffle.

    A task writing directly to a million groups would emit one row per leaf. While ``stride`` is greater than 1, it
    instead emits one chunk per range of ``stride`` groups. One group in the range acts as a relay, pruning the leaves
    it receives and forwarding them to the next stage.
    """

    groups: Broadcast
    min_words: int
    stride: int

    def _pieces(
        self, leaves: np.ndarray, repeats: np.ndarray, salt: int
    ) -> pa.RecordBatch:
        split_points = np.searchsorted(leaves[PATH], self.groups.value[:: self.stride])
        range_ids = np.flatnonzero(np.diff(split_points, append=leaves.shape[1]))
        packer = Packer()
        # Repeats found earlier are only passed through, so distribute them evenly across chunks.
        chunks = {
            "leaves": np.split(leaves, split_points[range_ids[1:]], axis=1),
            "repeats": np.array_split(merge_spans(repeats), len(range_ids), axis=1),
        }
        packed = {
            name: pa.array(map(packer.pack, arrays), pa.binary())
            for name, arrays in chunks.items()
        }
        return pa.record_batch(
            {"group": range_ids * self.stride + salt % self.stride, **packed}
        )

    def _subtrees(self, chunks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        packer = Packer()

        def unpack_column(column: str, row_count: int) -> np.ndarray:
            return np.hstack(
                [packer.unpack(chunk.as_py(), row_count) for chunk in chunks[column]]
            )

        leaves, repeats = prune_repeats(
            unpack_column("leaves", LEAF_ROWS), self.min_words
        )
        return leaves, np.hstack([repeats, unpack_column("repeats", SPAN_ROWS)])

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves, repeats in _build_local_trees(batches, self.min_words):
            yield self._pieces(leaves, repeats, int(leaves[CHECKSUM].sum()))

    def relay(self, chunks: pa.Table) -> pa.Table:
        return pa.table(
            self._pieces(*self._subtrees(chunks), chunks["group"][0].as_py())
        )

    def receive(self, chunks: pa.Table) -> pa.Table:
        return pa.table(_span_batch(merge_spans(self._subtrees(chunks)[1])))


def _merge_sorted_span_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted spans, carrying over the last span of each batch because it may continue in the next."""
    pending_span = np.empty((SPAN_ROWS, 0), np.int64)
    for batch in batches:
        merged = merge_spans(
            np.hstack([pending_span, [column.to_numpy() for column in batch.columns]])
        )
        pending_span = merged[:, -1:]
        yield _span_batch(merged[:, :-1])
    yield _span_batch(pending_span)


def find_maximal_repeats(
    docs_df: DataFrame,
    min_words: int = 13,
    group_leaves: int = 2**19,
    fan_out: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``length`` for each maximal span duplicated from earlier documents.

    Spans are measured in words, and ``start`` is zero-based. A word is part of a span if it lies in a window of
    ``min_words`` words that also occurs in a document with a smaller id. ``group_leaves`` and ``fan_out`` limit each
    task's memory use and number of outputs, and do not affect the result.
    """
    # Sort so that retries are deterministic: a retried task produces the same slices and chunks as its first attempt.
    texts_df = (
        docs_df.select(col("doc_id").cast("long"), "text")
        .dropna()
        .sortWithinPartitions("doc_id", "text")
    )
    boundaries = compute_prefix_boundaries(texts_df, min_words, group_leaves)
    stride = 1
    while stride * fan_out < len(boundaries):
        stride *= fan_out

    router = _LeafRouter(
        docs_df.sparkSession.sparkContext.broadcast(boundaries), min_words, stride
    )
    chunks_df = texts_df.mapInArrow(router.send, _PIECE_SCHEMA)
    num_partitions = max(
        get_shuffle_partitions(texts_df), len(boundaries) // _GROUPS_PER_TASK
    )
    while router.stride > 1:
        router = replace(router, stride=router.stride // fan_out)
        chunks_df = (
            chunks_df.repartition(num_partitions, "group")
            .groupBy("group")
            .applyInArrow(bind_group_function(router.relay), _PIECE_SCHEMA)
        )
    repeats_df = (
        chunks_df.repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(bind_group_function(router.receive), _SPAN_SCHEMA)
    )
    sorted_df = repeats_df.repartition("doc_id").sortWithinPartitions("doc_id", "start")
    return checkpoint_and_release(
        sorted_df.mapInArrow(_merge_sorted_span_batches, _SPAN_SCHEMA)
    )


def remove_repeats(
    docs_df: DataFrame, min_words: int = 13, **tuning_options: int
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans and the remaining ``text`` for each row.

    Duplicates are detected on the original input by ``find_maximal_repeats``, and the remaining words are joined with
    single spaces. Null or empty text produces an empty string, and texts are never truncated. Rows that share an id
    are not deduplicated against each other and have the same spans removed. Rows with a null id have no spans removed
    and do not affect other rows. Other columns are ignored, and empty input produces empty output.
    """
    span = struct("start", col("start") + col("length")).cast(
        "struct<start: int, end: int>"
    )
    spans = sort_array(collect_list(span)).alias("removed")
    spans_df = (
        find_maximal_repeats(docs_df, min_words, **tuning_options)
        .groupBy("doc_id")
        .agg(spans)
    )
    joined_df = docs_df.select("doc_id", "text").join(spans_df, "doc_id", "left")
    tokenized_df = joined_df.select(
        "doc_id",
        split_words("text").alias("words"),
        coalesce("removed", array()).alias("removed"),
    )

    gap_starts = array_prepend(col("removed.end"), 0)
    gap_ends = array_append(col("removed.start"), size("words"))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.slice("words", start + 1, greatest(end - start, lit(0))),
    )
    deduplicated_df = tokenized_df.withColumns(
        {"n_words": size("words").cast("long"), "kept": flatten(gaps)}
    )
    n_removed = (col("n_words") - size("kept")).alias("n_removed")
    return deduplicated_df.select(
        "doc_id", "n_words", n_removed, "removed", array_join("kept", " ").alias("text")
    )
