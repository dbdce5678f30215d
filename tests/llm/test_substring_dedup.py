import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from phenorisk.llm.equivalent_sql import read_statement
from phenorisk.llm.queries import repeated_passages
from phenorisk.llm.substring_dedup import (
    find_maximal_repeats,
    compute_prefix_boundaries,
    remove_repeats,
)
from phenorisk.llm.suffix_tree import (
    LEAF_ROWS,
    PATH,
    Packer,
    build_suffix_leaves,
    prune_repeats,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.tables import collect_sorted_tuples


def brute_force_dedup(rows, width):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        tokens = words(text)
        ngrams = [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed_indices),
                " ".join(w for i, w in enumerate(tokens) if i not in removed_indices),
            )
        )
        seen.update(ngrams)
    return results


def corpus_with_duplicates():
    passage = generate_text(0, 60)
    long_text = generate_text(1, 50_000)
    texts = [
        f"{generate_text(seed, seed)}\n{passage}\t{generate_text(seed + 100, 9)}"
        for seed in range(2, 9)
    ]
    texts += (
        [generate_text(10, 40)] * 30
        + [generate_text(0, size) for size in (12, 13, 14)]
        + [passage.upper()]
    )
    texts += [generate_text(seed, 200, vocabulary=2) for seed in range(20, 26)]
    texts += [
        "la " * 500,
        "la " * 13,
        f"{generate_text(30, 20)} {generate_text(30, 20)}",
        long_text,
        long_text[-300:],
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(random.Random(1).sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(
    "width, sizes", [(13, {"group_leaves": 2000, "fan_out": 4}), (3, {}), (50, {})]
)
def test_dedup_matches_brute_force_with_single_and_multi_stage_shuffle(
    spark, width, sizes
):
    rows = corpus_with_duplicates()
    deduped_df = remove_repeats(documents(spark, rows), width, **sizes)
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "n_words", "n_removed", "text"
    ) == brute_force_dedup(rows, width)


def test_long_repeat_yields_single_maximal_span(spark):
    docs_df = documents(
        spark,
        [(1, f"a {generate_text(0, 60)} b"), (2, f"c d {generate_text(0, 60)} e")],
    )
    assert collect_sorted_tuples(find_maximal_repeats(docs_df)) == [(2, 2, 60)]


def test_skewed_prefix_is_partitioned_by_longer_prefixes(spark):
    texts = [f"{generate_text(0, 12)} end{i}" for i in range(1000)]
    boundaries = compute_prefix_boundaries(
        documents(spark, enumerate(texts)).select("doc_id", "text"), 13, group_leaves=20
    )
    paths = build_suffix_leaves(np.arange(1000), pa.array(texts), 13)[PATH]
    assert np.bincount(np.searchsorted(boundaries, paths, side="right")).max() < 40


def test_leaves_are_deduplicated_per_task_and_packed_losslessly():
    leaves, repeats = prune_repeats(
        build_suffix_leaves(
            np.arange(100), pa.array([generate_text(0, 20), "la " * 20] * 50), 13
        ),
        13,
    )
    assert (leaves.shape[1], repeats.shape[1]) == (8 + 1, 49 * (8 + 1))
    assert (Packer().unpack(Packer().pack(leaves), LEAF_ROWS) == leaves).all()


def test_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(0, 13)) for doc_id in (None, 1, 1, 2, 2)]
    )
    assert collect_sorted_tuples(remove_repeats(docs_df), "doc_id", "n_removed") == [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 13),
        (2, 13),
    ]


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_report_matches_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = conn.sql(read_statement("repeated_passages")).to_arrow_table()
    assert_same_rows(repeated_passages(spark, small_dir), expected)
