"""Word-level suffix subtrees, stored as sorted arrays, for corpus partitions that fit in a single task.

Each word is hashed to a 16-letter alphabet, so the path from the root to a suffix fits in one integer, and sorting
those integers yields the leaves in tree order. The longest common prefix (LCP) length of two adjacent leaves is the
depth of the node where they branch, and a run of leaves that branch at a given depth or deeper forms one internal
node. Trees are truncated at the minimum repeat length, and nodes at that depth are called deep nodes. A longer repeat
appears as a chain of deep nodes, one word apart, and is reassembled by ``merge_spans``.

Different words can hash to the same letter, so the leaves of a deep node are verified against a 40-bit checksum of
their original words. The collision probability for two different 13-word passages ranges from 2**-44, if only one
word differs, down to 2**-92.
"""

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from phenorisk.llm.text import Words, offsets_to_positions

LETTER_BITS = 4
PATH_LETTERS = 15

# Maximum words encoded in a path. Checksum digits fill the rest, so even leaves that share a phrase can be split.
_MAX_SPELLED = 13

_CHECKSUM_BITS = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Row indices of the int64 leaf array. Span arrays contain only the last three rows.
PATH, CHECKSUM, DOC, START, LENGTH = range(5)
LEAF_ROWS, SPAN_ROWS = 5, 3


def build_suffix_leaves(
    doc_ids: np.ndarray, texts: pa.Array, min_words: int
) -> np.ndarray:
    """Build one leaf for each suffix of at least ``min_words`` words."""
    words = Words.split(texts)
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    letters = hashes >> (64 - LETTER_BITS)

    window_count = max(0, len(hashes) - min_words + 1)
    path_depth = min(min_words, _MAX_SPELLED)
    paths, checksums = np.zeros((2, window_count), np.uint64)
    for depth in range(min_words):
        checksums += hashes[depth : depth + window_count]
        checksums *= _HASH_MULTIPLIER
        if depth < path_depth:
            paths <<= LETTER_BITS
            paths |= letters[depth : depth + window_count]
    spare_bits = LETTER_BITS * (PATH_LETTERS - path_depth)
    paths = (paths << spare_bits) | (checksums >> (64 - spare_bits))
    checksums = (checksums << spare_bits) >> (64 - _CHECKSUM_BITS)

    doc_lengths = np.diff(words.offsets)
    positions = offsets_to_positions(words.offsets)
    valid_starts = np.flatnonzero(
        positions + min_words <= np.repeat(doc_lengths, doc_lengths)
    )
    leaves = np.empty((LEAF_ROWS, len(valid_starts)), np.int64)
    leaves[PATH], leaves[CHECKSUM] = paths[valid_starts], checksums[valid_starts]
    leaves[DOC], leaves[START], leaves[LENGTH] = (
        np.repeat(doc_ids, doc_lengths)[valid_starts],
        positions[valid_starts],
        min_words,
    )
    return leaves


def _branch_depths(paths: np.ndarray) -> np.ndarray:
    """Return the LCP length of each sorted path and its predecessor, or 0 for the first path."""
    depths = np.zeros(len(paths), np.int64)
    place_values = 1 << (LETTER_BITS * np.arange(PATH_LETTERS))
    depths[1:] = PATH_LETTERS - np.searchsorted(
        place_values, paths[1:] ^ paths[:-1], side="right"
    )
    return depths


def _column_change_mask(rows: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first column and for each column that differs from the previous one."""
    changed = np.ones(rows.shape[1], bool)
    changed[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
    return changed


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge overlapping or adjacent spans with the same key.

    The last two rows are start and length; the preceding rows form the key.
    """
    if not spans.shape[1]:
        return spans
    spans = spans.take(np.lexsort(spans[-2::-1]), axis=1)
    starts, ends = spans[-2], spans[-2] + spans[-1]
    # Offset each key's spans past those of the previous key, so a single running maximum works for all keys.
    key_offsets = np.cumsum(_column_change_mask(spans[:-2])) * (ends.max() + 1)
    running_max_end = np.maximum.accumulate(ends + key_offsets)
    run_starts = np.flatnonzero(
        np.append(True, (starts + key_offsets)[1:] > running_max_end[:-1])
    )
    merged = spans.take(run_starts, axis=1)
    merged[-1] = np.maximum.reduceat(ends, run_starts) - merged[-2]
    return merged


def prune_repeats(leaves: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree from ``leaves`` and keep only the earliest document's leaves under each deep node.

    Returns the retained leaves, sorted by path, and the spans of the pruned leaves. A leaf pruned within a partition
    would also be pruned in the full corpus, so trees can be pruned, merged and pruned again.
    """
    leaves = leaves.take(np.argsort(leaves[PATH]), axis=1)
    matches_previous = _branch_depths(leaves[PATH]) >= min(min_words, _MAX_SPELLED)
    is_candidate = matches_previous | np.roll(matches_previous, -1)

    # Collapse overlapping occurrences within a document into one leaf, no matter how often a word repeats.
    candidates = merge_spans(leaves.compress(is_candidate, axis=1))
    is_node_start = _column_change_mask(candidates[:DOC])
    is_duplicate = (
        candidates[DOC] != candidates[DOC][is_node_start][np.cumsum(is_node_start) - 1]
    )

    retained = np.hstack(
        [
            leaves.compress(~is_candidate, axis=1),
            candidates.compress(~is_duplicate, axis=1),
        ]
    )
    return retained.take(np.argsort(retained[PATH], kind="stable"), axis=1), candidates[
        DOC:
    ].compress(is_duplicate, axis=1)


class Packer:
    """Delta-encodes and compresses leaves or spans sorted by their first row, to about 13 bytes per leaf."""

    def __init__(self):
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, rows: np.ndarray) -> bytes:
        delta_encoded = rows.astype("<i8", order="C")
        delta_encoded[0, 1:] -= rows[0, :-1]
        # Group bytes by significance so that unused high-order bytes form long, compressible runs.
        return self._compressor.compress(
            delta_encoded.view(np.uint8)
            .reshape(*rows.shape, 8)
            .transpose(0, 2, 1)
            .flatten()
        )

    def unpack(self, packed: bytes, row_count: int) -> np.ndarray:
        byte_planes = np.frombuffer(
            self._decompressor.decompress(packed), np.uint8
        ).reshape(row_count, 8, -1)
        rows = np.stack(list(byte_planes.transpose(1, 0, 2)), axis=2).view("<i8")[
            :, :, 0
        ]
        np.cumsum(rows[0], out=rows[0])
        return rows
