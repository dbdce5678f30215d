"""Tests for quality filtering. The low-quality texts are synthetic and deliberately corrupted."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col, collect_list, lit, struct, when

from phenorisk.llm import sketches
from phenorisk.llm.quality import (
    COUNT_COLUMNS,
    FENCES,
    _count_signals,
    evaluate_quality,
    filter_by_quality,
    compute_quality_limits,
)
from phenorisk.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.tables import collect_sorted_tuples


def brute_force_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        sum(map(len, tokens)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_count,
    )
    return len(tokens), *counts, len(tokens) < 50 or 2 * repeated_count > len(tokens)


def generate_text_with_symbols(seed):
    return generate_text(seed, 80).replace(" ", "$ ")


def test_counts_match_brute_force(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \nx\r\n \nx\nx",
        "a bc d ab c d",
        "#*$%&|<> @",
    ]
    texts += [
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        half_repeated.replace(generate_text(2, 1), ""),
    ]
    texts += [generate_text(4, 300, 5), generate_text(5, 60_000, 60)]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    actual = collect_sorted_tuples(
        evaluate_quality(documents(spark, rows)),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    assert [row[:-1] for row in actual] == [
        (doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows
    ]
    assert not any(base_failed and kept for *_, base_failed, kept in actual)


def test_limits_are_per_group_and_small_groups_fall_back_to_parent(spark):
    rows = [(seed, generate_text(seed, 80), "en", "news") for seed in range(200)]
    rows += [
        (seed, generate_text_with_symbols(seed), None, None) for seed in range(200, 250)
    ]
    # The same text is typical for one group and for a small source in that group's language, but an outlier elsewhere.
    inliers = [
        (None, generate_text_with_symbols(0), None, None),
        (900, generate_text_with_symbols(0), None, "small"),
    ]
    outliers = [
        (None, generate_text_with_symbols(0), "en", "news"),
        (0, generate_text_with_symbols(0), "en", "small"),
        (901, generate_text_with_symbols(0), "xx"),
    ]
    docs_df = documents(
        spark,
        rows
        + inliers
        + outliers
        + [(902, generate_text(0, 80).upper(), "en", "news"), (903, None)],
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(
        collect_sorted_tuples(filtered_df, "doc_id", "text", "lang", "source")
    ) == Counter(rows + inliers)


def test_one_extra_document_does_not_change_source_verdict(spark):
    rows = [(seed, generate_text(seed, 80), "en", "news") for seed in range(600)]
    rows += [
        (size * 100 + seed, generate_text_with_symbols(seed), "en", f"code {size}")
        for size in (49, 50)
        for seed in range(size)
    ]
    assert evaluate_quality(documents(spark, rows)).filter("kept").count() == len(rows)


def test_margin_depends_on_group_text_length_and_limits_are_inclusive(spark):
    rows = [
        (None, generate_text(seed, size), "en", str(size))
        for size in (64, 256)
        for seed in range(60)
    ]
    rows += [
        (count, generate_text(0, 64) + "#" * count, "en", source)
        for count in (1, 4, 5)
        for source in ("64", "256")
    ]
    filtered_df = filter_by_quality(documents(spark, rows)).filter("doc_id IS NOT NULL")
    assert collect_sorted_tuples(filtered_df, "doc_id", "source") == [
        (1, "256"),
        (1, "64"),
        (4, "64"),
    ]


def test_upper_limits_vary_across_sample_groups(spark, medium_dir):
    limits = compute_quality_limits(read_corpus_table(spark, medium_dir)).collect()
    assert all(len({row[name].high for row in limits}) >= 3 for name in FENCES)


def test_merged_sketch_bounds_contain_exact_quantile(spark):
    values = np.random.default_rng(1).lognormal(size=400) * (np.arange(400) % 5 > 0)
    entry = struct(
        sketches.bucket_index(col("value")).alias("bucket"), lit(1.0).alias("weight")
    )
    group_sketch, other_sketch = (
        collect_list(when(col("is_own") == is_own, entry)) for is_own in (True, False)
    )
    values_df = spark.createDataFrame(
        [(n < 300, v) for n, v in enumerate(values.tolist())],
        "is_own boolean, value double",
    )
    merged_df = values_df.agg(
        sketches.merge_sketches(group_sketch, other_sketch, 200).alias("sketch")
    )
    for probability in (0.1, 0.5, 0.95):
        low, high = merged_df.select(
            *(
                sketches.quantile(col("sketch"), probability, is_upper)
                for is_upper in (False, True)
            )
        ).first()
        assert (
            low
            <= np.quantile([*values, *values[300:]], probability, method="inverted_cdf")
            <= high
            <= 1.022 * low
        )


def test_signal_counts_use_no_python_udf_or_shuffle(spark, small_dir, capsys):
    _count_signals(read_corpus_table(spark, small_dir)).explain()
    query_plan = capsys.readouterr().out
    assert query_plan.count("sort_array(") == 1 and not any(
        operator in query_plan for operator in ("Python", "Arrow", "Exchange")
    )


def test_verdicts_match_sample_labels(spark, medium_dir):
    labelled_df = quality_verdicts(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
