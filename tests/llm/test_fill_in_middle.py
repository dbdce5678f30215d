import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from phenorisk.llm.equivalent_sql import read_statement
from phenorisk.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    locate_cuts,
    restored,
)
from phenorisk.llm.queries import infilling_digests
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.tables import collect_sorted_tuples

UNIT_PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


def reference_split(text, random_values, unit):
    units = re.findall(UNIT_PATTERNS[unit], text)
    start, end = sorted(value % (len(units) + 1) for value in random_values)
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:end]),
        "".join(units[end:]),
    )


def brute_force_fill_in_middle(doc_id, text, config):
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    text, random_values = text or "", [
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    ]
    unit_count, prefix, middle, suffix = reference_split(
        text, random_values[:2], config.unit
    )
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or random_values[2] % 100 >= config.percent
    ):
        return doc_id, text, unit_count, "plain", None, None
    form = "spm" if random_values[3] % 100 < config.suffix_first_percent else "psm"
    segments = {
        "p": config.prefix_mark + prefix,
        "s": config.suffix_mark + suffix,
        "m": config.middle_mark + middle,
    }
    return (
        doc_id,
        "".join(map(segments.get, form)),
        unit_count,
        form,
        len(prefix),
        len(middle),
    )


# Covers line feed (0x0A), adjacent byte values, and 2- to 4-byte characters containing 0x8A (0x0A with the high bit set).
texts = st.text("\n\x00\t\x0ba\x7fÊ \U0001f60a", max_size=40)
draws = st.tuples(st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(texts, draws), min_size=1, max_size=6),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_locates_split_offsets_at_any_byte_alignment(rows, unit):
    sliced = pa.array([b"skipped\n\n", *(text.encode() for text, _ in rows), b"\n"])[
        1:-1
    ]
    for (text, random_values), actual in zip(
        rows,
        locate_cuts(
            sliced, np.array([random_values for _, random_values in rows]).T, unit
        ).T,
    ):
        unit_count, prefix, middle, _ = reference_split(text, random_values, unit)
        assert list(actual) == [
            unit_count,
            len(prefix.encode()),
            len((prefix + middle).encode()),
            len(prefix),
            len(middle),
        ]


@pytest.mark.parametrize(
    "plan",
    [
        InfillingConfig(),
        InfillingConfig("character", 70, 20, 1, "<|pre|>", "<|suf|>", "«mid»"),
    ],
)
def test_edge_case_rows_match_brute_force_and_round_trip(spark, plan):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "\n\n\n",
        "a\r\nb\rc",
        "has <S> and «mid»\n",
        "<P\n><S<M\n>P><|pre|<|suf\n",
    ] * 8
    long_text = generate_text(1, 400_000).replace("7 ", "é\n")
    rows = [
        (None, "no\nid\n"),
        (-1, "twice\nover"),
        (-1, "twice\nover"),
        (-2, long_text),
        *enumerate(texts),
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["form", "N", "cuts", "digest", "others"], lit("extra"))
    )
    result_df = fill_in_middle(docs_df, plan).withColumn(
        "restored", restored(col("text"), col("form"), plan)
    )
    actual = collect_sorted_tuples(
        result_df,
        "doc_id",
        "text",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "restored",
        "cuts",
    )
    assert Counter(actual) == Counter(
        (*brute_force_fill_in_middle(*row, plan), row[1] or "", "extra") for row in rows
    )
    assert {row[3] for row in actual} == {"plain", "psm", "spm"}


def test_report_matches_sql_in_single_pass_without_shuffle(spark, medium_dir, capsys):
    report_df = infilling_digests(spark, medium_dir)
    assert_same_rows(
        report_df, run_sql(medium_dir, read_statement("infilling_digests"))
    )
    report_df.explain()
    query_plan = capsys.readouterr().out
    assert query_plan.count("cuts_of(") == 1 and "Exchange" not in query_plan


@pytest.mark.parametrize(
    "options",
    [{"unit": "word"}, *({"middle_mark": m} for m in ("", "<P>", "S", "##", ">M"))],
)
def test_rejects_irreversible_config(options):
    with pytest.raises(ValueError):
        InfillingConfig(**options)


def test_empty_input(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
