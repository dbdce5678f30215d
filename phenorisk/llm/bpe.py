"""BPE encoding and decoding that matches the output of the tokenizers library.

The tokenizer is a byte-level BPE file in that library's JSON format. It is read on the driver and broadcast. Its own
normalizer and pre-tokenizer split the text into pieces, since their Unicode tables are part of its definition; the
pieces are encoded by ``BacktrackingEncoder``. Each distinct word in a batch is encoded once and cached, and each text's
ids are gathered from those results. Decoding gathers bytes through an offset table. No shuffle is needed.
"""

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from phenorisk.llm.backtracking import BacktrackingEncoder, evict_newest_entries
from phenorisk.llm.text import Words, lengths_to_offsets, slice_batches

_SLICE_BYTES = 2 * 2**20
# Limit each worker's word and piece caches to about 70 MB.
_MAX_WORDS = 340_000
_MAX_PIECES = 2**16
_MAX_REMEMBERED_LENGTH = 48

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to bytes: visible Latin-1 characters map to themselves, the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(remapped)
    }


def _read_tokenizer(path: str) -> str:
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model.get("type") == "BPE"
        and any(
            step.get("type") == "ByteLevel"
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        )
        and model["vocab"].keys() >= _build_char_to_byte_map().keys()
        and not any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
        and (config["decoder"] is None or config["decoder"]["type"] == "ByteLevel")
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return definition


def _encode_to_packed_ids(encoder: BacktrackingEncoder, piece: str) -> bytes:
    return array("i", encoder.encode(piece)).tobytes()


class _Codec:
    """Encodes and decodes Arrow batches on one worker."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        encoder = BacktrackingEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._remembered: dict[str, bytes] = {}
        self._piece_ids = partial(_encode_to_packed_ids, encoder)
        self._short_piece_ids = lru_cache(_MAX_PIECES)(self._piece_ids)

        empty_vocab_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        # Words can be encoded independently only if the tokenizer discards the whitespace between them.
        pieces = [
            piece for piece, _ in self._split(self._normalize(" a \t\n\v\f\rb . ."))
        ]
        self._by_word = pieces == ["a", "b", ".", "."] and not any(
            re.search(r"\s", token) for token in self._added
        )

        # Without a decoder, raw token strings are joined with spaces. The last entry is reserved for unknown ids.
        self._separator, char_to_byte = (
            (b" ", None)
            if config["decoder"] is None
            else (b"", _build_char_to_byte_map())
        )
        token_to_id = model["vocab"] | self._added
        entries = [b""] * (max(token_to_id.values()) + 2)
        for token, idx in token_to_id.items():
            in_alphabet = char_to_byte and char_to_byte.keys() >= set(token)
            entries[idx] = self._separator + (
                bytes(map(char_to_byte.get, token)) if in_alphabet else token.encode()
            )
        self._offsets = lengths_to_offsets(np.array([len(entry) for entry in entries]))
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(b"".join(entries))]
        self._entries = pa.Array.from_buffers(pa.large_binary(), len(entries), buffers)

    def _encode_anew(self, text: str) -> bytes:
        is_cacheable = len(text) <= _MAX_REMEMBERED_LENGTH
        ids = []
        encode_piece = self._short_piece_ids if is_cacheable else self._piece_ids
        for part in self._around_added.split(text):
            if part in self._added:
                ids.append(array("i", [self._added[part]]))
            elif part:
                ids += [
                    encode_piece(piece)
                    for piece, _ in self._split(self._normalize(part))
                ]
        packed = b"".join(ids)
        if len(self._remembered) >= _MAX_WORDS:
            evict_newest_entries(self._remembered)
        if is_cacheable:
            self._remembered[text] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word:
            units = Words.split(texts)
        else:
            units = Words(
                texts.fill_null(""), np.arange(len(texts)), np.arange(len(texts) + 1)
            )
        get_cached = self._remembered.get
        packed = [
            get_cached(unit) or self._encode_anew(unit)
            for unit in units.distinct.to_numpy(zero_copy_only=False)
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ).astype(np.int32)
        ids_by_unit = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        ).take(units.codes)
        return pa.ListArray.from_arrays(
            ids_by_unit.offsets.take(units.offsets), ids_by_unit.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._entries) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        buffer = memoryview(self._entries.take(ids).buffers()[2])
        token_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        bounds = lengths_to_offsets(np.diff(self._offsets)[ids])[token_offsets].tolist()
        texts = [
            str(buffer[start + len(self._separator) : end], "utf-8", "replace")
            for start, end in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        {"definition": _read_tokenizer(tokenizer_path)}
    )


def _get_or_create_codec(broadcast: Broadcast) -> _Codec:
    """Return the codec, cached in the broadcast value. Workers reuse that value across tasks, so it is built once."""
    if "codec" not in broadcast.value:
        broadcast.value["codec"] = _Codec(broadcast.value["definition"])
    return broadcast.value["codec"]


def encode(
    docs_df: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``, and add ``decoded`` if ``with_decoded`` is set.

    The ids are an array or, if ``packed``, little-endian 32-bit integers as stored in training files. No special
    tokens are added, but those already in a text are recognized. Texts are never truncated, and null or empty texts
    have no tokens. All rows are preserved, including those with null or duplicate ids. Other columns pass through
    unless their name collides with an output column. Empty input produces empty output.
    """
    tokenizer_broadcast = _broadcast_tokenizer(docs_df, tokenizer_path)
    ids_type = "binary" if packed else "array<int>"
    fields = StructType.fromDDL(
        f"n_tokens long, token_ids {ids_type}"
        + (", decoded string" if with_decoded else "")
    )
    input_df = docs_df.drop(*fields.names)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            codec = _get_or_create_codec(tokenizer_broadcast)
            ids = output_ids = codec.encode(batch["text"])
            if packed:
                flat_ids = ids.values.to_numpy().astype("<u4")
                output_ids = pa.array(
                    [
                        row.tobytes()
                        for row in np.split(flat_ids, ids.offsets.to_numpy()[1:-1])
                    ]
                )
            result = batch.append_column(
                "n_tokens", ids.value_lengths().cast(pa.int64())
            ).drop_columns("text")
            result = result.append_column("token_ids", output_ids)
            yield (
                result.append_column("decoded", codec.decode(ids))
                if with_decoded
                else result
            )

    return input_df.mapInArrow(
        encode_batches, StructType([*input_df.drop("text").schema, *fields])
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the ``token_ids`` array into the ``decoded`` column, including special tokens.

    A null or empty array decodes to an empty string; null or unknown ids are skipped. Rows and other columns are kept.
    """
    tokenizer_broadcast = _broadcast_tokenizer(encoded_df, tokenizer_path)

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _get_or_create_codec(tokenizer_broadcast).decode(id_lists)

    return encoded_df.withColumn("decoded", decode_ids("token_ids"))
