"""Build a language model vocabulary from corpus token counts, and encode texts as the model's output ids.

A text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. Every counted token gets
its own output id, however rare it is. Tokens are grouped by suffix hash, and each group has one extra id for
out-of-vocabulary (OOV) tokens. The vocabulary is never truncated and remains a distributed table.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    floor,
    inline,
    length,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    zeroifnull,
)

from phenorisk.llm.shuffles import checkpoint_and_release
from phenorisk.llm.text import (
    Words,
    lengths_to_offsets,
    offsets_to_positions,
    slice_batches,
)
from phenorisk.operators.ordering import number_rows
from phenorisk.sources.scratch import checkpoint

# Additive smoothing applied to every token count. This is also the total weight of an OOV token.
SMOOTHING = 0.5

# A token is common if its relative frequency exceeds 1 / MAX_COMMON_TOKENS, which bounds the number of common tokens.
# Only common tokens are broadcast; the rest are too rare to be hot keys.
MAX_COMMON_TOKENS = 2**22
_MAX_COMMON_BYTES = 32

_GROUPS = 512
_SUFFIX_LENGTH = 2
# A band holds a group's tokens whose counts are within 5%. Training initialises them from their mean count, which
# keeps the prior small for any vocabulary. The first band of each group is reserved for OOV tokens.
_BANDS_PER_DOUBLING = 16
_BANDS_PER_GROUP = 64 * _BANDS_PER_DOUBLING
# Words are never empty, so this cannot collide with one.
_EOS_TOKEN = ""
_SLICE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    # Rare tokens, with columns ``token``, ``count`` and ``output``.
    rare: DataFrame
    # Common tokens, with the same schema.
    common: pa.Table
    # The OOV output id of each group.
    unseen: np.ndarray
    # Band offsets into the output ids, and each band's group and mean smoothed count.
    bounds: np.ndarray
    groups: np.ndarray
    masses: np.ndarray
    total: int
    distinct: int

    @property
    def output_type(self) -> np.dtype:
        """The smallest integer dtype that fits every output id."""
        return np.min_scalar_type(self.bounds[-1]).newbyteorder("<")


def _tokenize(texts: pa.Array) -> Words:
    words = Words.split(pc.ascii_lower(texts))
    distinct = pa.concat_arrays(
        [words.distinct.cast(pa.string()), pa.array([_EOS_TOKEN])]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return Words(distinct, codes, words.offsets + np.arange(len(words.offsets)))


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(tokens, -_SUFFIX_LENGTH).dictionary_encode()
    hashes = [
        zlib.crc32(suffix.encode()) % _GROUPS
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(hashes, np.int32)[suffixes.indices.to_numpy()]


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 2 * _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        counts = np.bincount(tokens.codes)
        yield pa.record_batch(
            {
                "token": tokens.distinct,
                "ending": _hash_suffixes(tokens.distinct),
                "count": counts,
            }
        )


def build_vocabulary(
    docs: DataFrame, max_common: int = MAX_COMMON_TOKENS
) -> Vocabulary:
    """Count all tokens in the corpus and assign output ids by suffix group and frequency."""
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "token string, ending int, count long"
    )
    counts = checkpoint_and_release(
        partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )
    level = floor(_BANDS_PER_DOUBLING * log2("count")) + 1
    banded = counts.withColumn("band", col("ending") * _BANDS_PER_GROUP + level)
    # Row numbers start at 1, so adding the group index reserves the first id of each group for OOV tokens.
    numbered = number_rows(banded, ["band", "token"], "number").withColumn(
        "output", col("number") + col("ending")
    )

    band_stats = numbered.groupBy("band").agg(F.sum("count"), count("*")).toArrow()
    band_ids, band_totals, band_sizes = (
        column.to_numpy() for column in band_stats.columns
    )
    total = int(band_totals.sum())
    distinct = int(band_sizes.sum())
    keys = np.union1d(band_ids, np.arange(_GROUPS) * _BANDS_PER_GROUP)
    sizes = np.ones(len(keys), np.int64)
    masses = np.full(len(keys), SMOOTHING)
    indices = np.searchsorted(keys, band_ids)
    sizes[indices], masses[indices] = band_sizes, band_totals / band_sizes + SMOOTHING
    bounds, (groups, levels) = lengths_to_offsets(sizes), np.divmod(
        keys, _BANDS_PER_GROUP
    )

    entries = numbered.select("token", "count", "output")
    is_common = (col("count") > total / max_common) & (
        octet_length("token") <= _MAX_COMMON_BYTES
    )
    rare = entries.filter(~is_common)
    common = entries.filter(is_common).toArrow().combine_chunks()
    return Vocabulary(
        rare, common, bounds[:-1][levels == 0], bounds, groups, masses, total, distinct
    )


def _pack_outputs(output_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [output_ids[start:end].tobytes() for start, end in pairwise(offsets)],
        pa.binary(),
    )


def _encode(
    common: Broadcast, unseen: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode common tokens. Others get a placeholder OOV id and are listed with their positions for a later join."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        matches = common.value.take(
            pc.index_in(tokens.distinct, value_set=common.value["token"])
        )
        counts = matches["count"].fill_null(0).to_numpy()
        output_ids = np.where(
            counts > 0,
            matches["output"].fill_null(0).to_numpy(),
            unseen[_hash_suffixes(tokens.distinct)],
        )
        log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0.0)

        is_rare = (counts == 0)[tokens.codes]
        rare_offsets = lengths_to_offsets(is_rare)[tokens.offsets].astype(np.int32)
        yield pa.record_batch(
            {
                "carried": batch["carried"],
                "outputs": _pack_outputs(
                    output_ids.astype(unseen.dtype)[tokens.codes], tokens.offsets
                ),
                "common_log_counts": np.add.reduceat(
                    log_counts[tokens.codes], tokens.offsets[:-1]
                ),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, tokens.distinct.take(tokens.codes[is_rare])
                ),
                "places": pa.ListArray.from_arrays(
                    rare_offsets,
                    offsets_to_positions(tokens.offsets)[is_rare].astype("i4"),
                ),
            }
        )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize and encode the texts once, for both training and scoring.

    Each row gets ``outputs`` (packed output ids), ``n_tokens``, ``n_known`` and ``log_counts`` (the sum of its tokens'
    smoothed log counts). All input columns except ``text`` are passed through in the ``carried`` struct.
    """
    output_type = vocabulary.output_type

    @arrow_udf("binary")
    def fill_rare_ids(packed: pa.Array, matches: pa.Array) -> pa.Array:
        output_ids, offsets = decode_outputs(packed, output_type)
        starts = np.repeat(
            offsets[:-1], pc.list_value_length(matches).fill_null(0).to_numpy()
        )
        positions, rare_ids = matches.flatten().flatten()
        output_ids = output_ids.copy()
        output_ids[starts + positions.to_numpy()] = rare_ids.to_numpy()
        return _pack_outputs(output_ids, offsets)

    texts = docs.select(struct(*docs.drop("text").columns).alias("carried"), "text")
    added_fields = "outputs binary, common_log_counts double, rare array<string>, places array<int>"
    common = docs.sparkSession.sparkContext.broadcast(vocabulary.common)
    encode = partial(_encode, common, vocabulary.unseen.astype(output_type))
    tokenized = texts.mapInArrow(
        encode, f"{texts.drop('text').schema.toDDL()}, {added_fields}"
    )
    tokenized = checkpoint(tokenized.withColumn("row", monotonically_increasing_id()))

    rare_tokens = tokenized.select(
        "row", inline(arrays_zip("rare", "places")).alias("token", "place")
    )
    # Partial aggregation does not reduce the data for collect_list, so repartition by text first.
    rare_matches = (
        rare_tokens.join(vocabulary.rare.hint("shuffle_hash"), "token")
        .repartition("row")
        .groupBy("row")
    )
    rare_matches = rare_matches.agg(
        count("*").alias("n_seen"),
        F.sum(log10(col("count") + SMOOTHING)).alias("rare_log_counts"),
        collect_list(struct("place", "output")).alias("found"),
    )
    n_tokens = (length("outputs") / output_type.itemsize).cast("long")
    n_oov = col("n_rare") - zeroifnull("n_seen")
    log_counts = (
        col("common_log_counts")
        + zeroifnull("rare_log_counts")
        + n_oov * math.log10(SMOOTHING)
    )
    joined = tokenized.withColumn("n_rare", size("rare")).join(
        rare_matches, "row", "left"
    )
    encoded = joined.select(
        "carried",
        fill_rare_ids("outputs", "found").alias("outputs"),
        n_tokens.alias("n_tokens"),
        (n_tokens - n_oov).alias("n_known"),
        log_counts.alias("log_counts"),
    )
    return checkpoint_and_release(encoded)


def decode_outputs(
    packed: pa.Array | pa.ChunkedArray, output_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an ``outputs`` column into a flat array of output ids and the offsets of each text."""
    buffer = b"".join(packed.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, output_type), lengths_to_offsets(
        pc.binary_length(packed).to_numpy() // output_type.itemsize
    )
