import random
from collections import Counter
from fractions import Fraction

import pytest

from phenorisk.llm import shuffles
from phenorisk.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    water_fill,
)
from tests.llm.corpus import documents, words
from tests.tables import collect_sorted_tuples

# Sources are in code point order, so their cyclic weights are 1, 2, 3, 1 and 2. The sizes total 120,000 words.
SOURCE_SIZES = {"Z": 96_000, "a": 1000, "é": 14_000, "😀": 0, None: 9000}


def corpus():
    rng, texts = random.Random(1), [(None, "😀"), ("", "😀"), ("word\t" * 9000, None)]
    for source in ("Z", "a", "é"):
        for _ in range(SOURCE_SIZES[source] // 20):
            size = rng.randrange(21)
            texts += [("w " * size, source), ("w " * (20 - size), source)]
    return [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)]


@pytest.fixture(scope="module")
def plan(spark):
    docs_df = documents(spark, corpus())
    return plan_mix(docs_df, assign_cyclic_weights(docs_df)).collect()


def test_redistributes_excess_from_capped_sources(plan):
    # Three sources hit the epoch cap initially or after redistribution. Then "é" does too, and "Z" gets the remainder.
    targets = {"Z": 48_000, "a": 3000, "é": 42_000, "😀": 0, None: 27_000}
    assert {(row.source, row.source_size, row.target) for row in plan} == {
        (source, size, targets[source]) for source, size in SOURCE_SIZES.items()
    }


def test_samples_whole_documents_to_within_half_a_document_of_each_source_target(plan):
    assert len(plan) == len(corpus())
    for source in SOURCE_SIZES:
        rows = [row for row in plan if row.source == source]
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 10
        assert all(row.taken == row.copies * row.size for row in rows)
        assert {row.copies for row in rows} == {"Z": {0, 1}, "😀": {0}}.get(source, {3})


def test_mix_matches_plan_with_reordered_rows_and_broadcast_disabled(
    spark, plan, monkeypatch
):
    monkeypatch.setattr(shuffles, "MAX_BROADCAST_BYTES", 0)
    docs_df = documents(spark, reversed(corpus()))
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df))
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "copies")) == Counter(
        {(row.doc_id, "extra"): row.copies for row in plan}
    )


def brute_force_mix(rows):
    """Cap sources one at a time, then select documents in sampling key order while that moves each source toward its target."""
    by_source = {}
    for _, text, source, sample_key in rows:
        by_source.setdefault(source, Counter())[sample_key] += len(words(text))
    sizes = {source: sizes_by_key.total() for source, sizes_by_key in by_source.items()}
    active_weights = {
        source: rank % 3 + 1
        for rank, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    targets = {}
    while active_weights:
        water_level = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(active_weights.values())
        )
        over_cap = [
            source
            for source in active_weights
            if water_level * active_weights[source] > 3 * sizes[source]
        ]
        targets |= {
            source: min(water_level * active_weights.pop(source), 3 * sizes[source])
            for source in over_cap[:1] or list(active_weights)
        }

    copies = {}
    for source, sizes_by_key in by_source.items():
        epochs, remaining = divmod(targets[source], sizes[source])
        for sample_key, size in sorted(sizes_by_key.items()):
            copies[source, sample_key], remaining = (
                epochs + (remaining > 0 and 2 * remaining >= size),
                remaining - size,
            )
    return Counter(
        (doc_id, source, copies[source, sample_key])
        for doc_id, _, source, sample_key in rows
    )


def test_plan_matches_brute_force_with_skewed_sampling_keys(spark):
    rng = random.Random(2)
    sources = rng.choices([None, *"abcdef"], [3, 40, 1, 9, 20, 2, 12], k=900)
    rows = [
        (n if n % 3 else 7, "w " * rng.randint(1, 30), None, source)
        for n, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows)
    expected = brute_force_mix(
        docs_df.select("doc_id", "text", "source", MixConfig().draw()).collect()
    )
    assert (
        Counter(
            collect_sorted_tuples(
                plan_mix(docs_df, assign_cyclic_weights(docs_df)),
                "doc_id",
                "source",
                "copies",
            )
        )
        == expected
    )


def test_caps_targets_at_max_epochs_when_budget_is_unreachable(spark):
    sources_df = spark.sql(
        "SELECT * FROM VALUES (10, 1d), (30, 1d), (50, 0d) AS t(source_size, weight)"
    )
    assert collect_sorted_tuples(
        water_fill(sources_df, MixConfig(share=9, max_epochs=1.5)), "target"
    ) == [(0,), (15,), (45,)]


def test_duplicate_rows_null_ids_and_unweighted_sources(spark):
    docs_df = documents(
        spark,
        [
            (None, "a b", None, "s"),
            (1, "a", None, "s"),
            (1, "a", None, "s"),
            (2, "a b c d"),
        ],
    )
    plan_df = plan_mix(docs_df, spark.sql("SELECT 's' AS source, 5 AS weight"))
    assert collect_sorted_tuples(plan_df, "doc_id", "taken") == [
        (None, 4),
        (1, 2),
        (1, 2),
        (2, 0),
    ]


def test_empty_input(spark):
    assert (
        plan_mix(
            documents(spark, []), assign_cyclic_weights(documents(spark, []))
        ).collect()
        == []
    )
