"""Count and locate UTF-8 bytes eight at a time, as lanes of 64-bit words (SWAR, SIMD within a register).

A byte is *marked* by setting the high bit of its lane. Text is never decoded, and the full list of marked positions
is never materialized.
"""

import numpy as np
import pyarrow as pa

from phenorisk.llm.text import lengths_to_offsets

_LANES = 8
_ONES = np.uint64(0x0101010101010101)
_HIGH_BITS = _ONES * np.uint64(0x80)
_LOW_BITS = _ONES * np.uint64(0x7F)


class ByteMasks:
    """Rank/select index over the marked bytes in an array of 64-bit words."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._before = lengths_to_offsets(np.bitwise_count(words))

    def count_before(self, positions: np.ndarray) -> np.ndarray:
        word_index, lane = np.divmod(positions, _LANES)
        lower_lanes_mask = (np.uint64(1) << (8 * lane).astype(np.uint64)) - 1
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & lower_lanes_mask
        )

    def positions_of(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the marked bytes with the given zero-based ranks."""
        word_index = np.searchsorted(self._before, ranks, "right") - 1
        rank_in_word = (ranks - self._before[word_index]).astype(np.uint64)
        # The multiplication computes per-lane prefix sums. The subtraction marks lanes whose sum is at most the rank.
        prefix_sums = (self._words[word_index] >> 7) * _ONES
        return _LANES * word_index + np.bitwise_count(
            ((rank_in_word * _ONES | _HIGH_BITS) - prefix_sums) & _HIGH_BITS
        )


class Utf8Words:
    """Non-null texts in one contiguous buffer. Text ``i`` occupies bytes ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.offsets = offsets - offsets[0]
        size_bytes = self.offsets[-1]
        # Zero-pad through the word containing the end offset, plus one lookahead byte.
        self._bytes = np.zeros((size_bytes // _LANES + 1) * _LANES + 1, np.uint8)
        self._bytes[:size_bytes] = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]

    def line_ends(self) -> ByteMasks:
        """Mark line feeds. The addition sets the high bit of non-matching lanes and never carries between lanes."""
        differences = self._bytes[:-1].view("<u8") ^ (_ONES * np.uint64(ord("\n")))
        return ByteMasks(
            ~(((differences & _LOW_BITS) + _LOW_BITS) | differences) & _HIGH_BITS
        )

    def character_ends(self) -> ByteMasks:
        """Mark the last byte of each character, i.e. each byte not followed by a continuation byte (10xxxxxx)."""
        next_bytes = self._bytes[1:].view("<u8")
        return ByteMasks((~next_bytes | (next_bytes << 1)) & _HIGH_BITS)
