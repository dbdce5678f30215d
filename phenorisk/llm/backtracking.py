"""Linear-time byte-pair encoding (BPE) of a pre-tokenized piece, using backtracking instead of applying merges.

Two tokens are compatible if BPE-encoding their concatenation yields the same two tokens. Exactly one segmentation of a
piece has only compatible adjacent tokens, and it equals the standard BPE output. The encoder therefore takes the
longest match at each position, tries shorter tokens while the pair is incompatible, and backtracks when none is left.
Dead-end positions are never revisited, which keeps the running time linear.
"""

import math
from collections.abc import Mapping, Sequence

import ahocorasick

# Code point offset that encodes the end-of-word suffix in a piece's last character, if the vocabulary uses one.
_FINAL = 0x1000
_NO_TOKEN = -1
# Size limit for the lazily populated cache of token pair compatibility.
_MAX_TABLE_PAIRS = 340_000


def evict_newest_entries(cache: dict) -> None:
    """Evict the newest quarter of the cache, since frequent keys tend to be inserted early."""
    for _ in range(len(cache) // 4):
        cache.popitem()


class BacktrackingEncoder:
    """BPE encoder for a byte-level ``vocabulary`` and its ``merges``, given in priority order."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str,
    ):
        self._word_end = word_end
        self._size = max(vocabulary.values()) + 1
        token_texts = {
            token_id: token for token, token_id in vocabulary.items() if len(token) == 1
        }
        token_texts |= {
            vocabulary[char + word_end]: self._marked(char)
            for char in token_texts.values()
        }
        self._ranks = [-1] * self._size
        self._halves = {}
        self._merge_ranks = {}
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # Skip unreachable merges, where an earlier merge always crosses the boundary between the two tokens.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
                (
                    self._ranks[token],
                    self._halves[token],
                    self._merge_ranks[left, right],
                ) = (rank, (left, right), rank)

        # Match in reverse to find the longest token that starts, rather than ends, at each position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_text in token_texts.items():
            self._automaton.add_word(token_text[::-1], token)
        self._automaton.make_automaton()
        self._lengths, self._next_shorter = [0] * self._size, [_NO_TOKEN] * self._size
        for token, token_text in token_texts.items():
            self._lengths[token] = len(token_text)
            self._next_shorter[token] = self._longest_matches(token_text[:-1]).get(
                len(token_text) - 2, _NO_TOKEN
            )
        self._compatible: dict[int, bool] = {}

    def _marked(self, piece: str) -> str:
        return piece[:-1] + chr(ord(piece[-1]) + _FINAL) if self._word_end else piece

    def _longest_matches(self, text: str) -> dict[int, int]:
        """Return the longest token starting at each position, with positions counted from the last character."""
        return dict(reversed(list(self._automaton.iter(text[::-1]))))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check compatibility: undo both tokens' merges, latest first, and verify no cross-boundary merge wins."""
        rank_limit = math.inf
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            if self._ranks[left] > self._ranks[right]:
                rank_limit = self._ranks[left]
                left = self._halves[left][1]
            elif self._ranks[right] >= 0:
                # Equal-rank merges apply left to right, so a cross-boundary merge wins a tie with this one.
                rank_limit = self._ranks[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def encode(self, piece: str) -> list[int]:
        """Return the token ids for a non-empty piece written in the byte-level alphabet."""
        pair_cache = self._compatible
        lengths = self._lengths
        next_shorter = self._next_shorter
        size = self._size
        if len(pair_cache) > _MAX_TABLE_PAIRS:
            evict_newest_entries(pair_cache)
        longest_matches = self._longest_matches(self._marked(piece))
        tokens = []
        dead_ends = set()
        position = len(piece) - 1
        token = longest_matches[position]
        while True:
            if token == _NO_TOKEN:
                dead_ends.add(position)
                position += lengths[tokens[-1]]
                token = next_shorter[tokens.pop()]
                continue
            next_position = position - lengths[token]
            is_valid = next_position not in dead_ends
            if is_valid and tokens:
                pair_key = tokens[-1] * size + token
                is_valid = pair_cache.get(pair_key)
                if is_valid is None:
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if not is_valid:
                token = next_shorter[token]
                continue
            tokens.append(token)
            if next_position < 0:
                return tokens
            position = next_position
            token = longest_matches[next_position]
