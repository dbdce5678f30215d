import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from phenorisk.llm import backtracking, bpe
from phenorisk.llm.backtracking import BacktrackingEncoder
from phenorisk.llm.queries import (
    get_default_tokenizer_path,
    read_corpus_table,
    token_digests,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.tables import collect_column, collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "e\u0301",
    *"<|endoftext|> <|ENDOFTEXT|> 's 'LL ΟΔΟΣ aaa 12 !? ſ".split(),
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5) | st.text("aehnst")
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec_and_library(request):
    path = os.path.join(os.path.dirname(get_default_tokenizer_path()), request.param)
    return bpe._Codec(bpe._read_tokenizer(path)), Tokenizer.from_file(path)


def reference_round_trip(reference_tokenizer, text):
    token_ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return token_ids, reference_tokenizer.decode(token_ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_encode_and_decode_match_reference_tokenizer(codec_and_library, texts):
    codec, reference_tokenizer = codec_and_library
    token_ids = codec.encode(pa.array(texts))
    assert list(zip(token_ids.to_pylist(), codec.decode(token_ids).to_pylist())) == [
        reference_round_trip(reference_tokenizer, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(codec_and_library, monkeypatch):
    codec, reference_tokenizer = codec_and_library
    monkeypatch.setattr(bpe, "_MAX_WORDS", 8)
    monkeypatch.setattr(backtracking, "_MAX_TABLE_PAIRS", 8)
    for text in [
        generate_text(1, 200).translate(str.maketrans("0123456789", "aehinorstu"))
    ] * 2:
        assert codec.encode(pa.array([text])).to_pylist() == [
            reference_round_trip(reference_tokenizer, text)[0]
        ]


def test_backtracks_when_longest_match_conflicts_with_higher_priority_merge():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    encoder = BacktrackingEncoder(
        vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")], word_end=""
    )
    assert encoder.encode("abcab") == [vocabulary[token] for token in ("a", "bc", "ab")]


def test_round_trip_handles_edge_case_rows_and_very_long_word(spark):
    texts = [*EDGE_CASE_TEXTS, "thinner" * 20_000]
    rows = [(None, "No id"), (-1, "Twice"), (-1, "Twice"), *enumerate(texts)]
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, rows), get_default_tokenizer_path()),
        get_default_tokenizer_path(),
    )
    reference_tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    expected = [
        (doc_id, *reference_round_trip(reference_tokenizer, text), "extra")
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_tuples(decoded_df, "doc_id", "token_ids", "decoded", "row")
        == expected
    )


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None, -4, 0, 10**6])], "n int, token_ids array<int>"
    )
    assert collect_column(
        bpe.decode(token_ids_df.coalesce(1), get_default_tokenizer_path()),
        "decoded",
        "n",
    ) == ["", "", "!"]


def test_encode_handles_empty_input(spark):
    assert (
        bpe.encode(documents(spark, []), get_default_tokenizer_path()).collect() == []
    )


def test_rejects_unsupported_tokenizer_type(spark, tmp_path):
    wordpiece_json = (
        Path(get_default_tokenizer_path())
        .read_text(encoding="utf-8")
        .replace('"BPE"', '"WordPiece"')
    )
    (tmp_path / "other.json").write_text(wordpiece_json, encoding="utf-8")
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    reference_tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_corpus_table(spark, small_dir), "doc_id", "text"
    ):
        token_ids, decoded = reference_round_trip(reference_tokenizer, text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (
                struct.pack(f"<{len(token_ids)}I", *token_ids),
                decoded.encode(),
            )
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_tuples(token_digests(spark, small_dir)) == expected
