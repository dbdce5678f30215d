"""Text and tokenization helpers for column expressions and Arrow batches. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    sha2,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def seeded_digest(seed: int, id_column: str) -> Column:
    """Return the hex SHA-256 of ``<seed>:<id>``, a pseudorandom value that is reproducible in other tools.

    A null id is treated as an empty string.
    """
    return sha2(
        concat(lit(f"{seed}:"), null_to_empty(col(id_column).cast("string"))), 256
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each word's position within its own text, given the ``offsets`` of consecutive texts."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that ``column`` exceeds ``target_bytes`` by at most one value per slice."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // target_bytes, prepend=-1))
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
        )
