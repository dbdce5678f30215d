import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from phenorisk.llm.components import connected_components
from phenorisk.llm.queries import simhash_groups
from phenorisk.llm.simhash import (
    choose_segment_count,
    drop_near_duplicates,
    group_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.tables import collect_sorted_tuples


def brute_force_fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [
        b" ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, radius):
    components = {}
    for root in range(len(fingerprints)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                distances = (
                    (fingerprint ^ fingerprints[node]).bit_count()
                    for fingerprint in fingerprints
                )
                stack += [
                    neighbour
                    for neighbour, distance in enumerate(distances)
                    if distance <= radius
                ]
    return [components[node] for node in range(len(fingerprints))]


def test_report_matches_brute_force(spark, tmp_path):
    long_text = generate_text(0, 20_000)
    texts = [
        generate_text(1, 40),
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c a b c a b c",
        long_text,
        f"{long_text} more",
        generate_text(1, 40).upper(),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = [brute_force_fingerprint(text) for text in texts]
    components = brute_force_components(fingerprints, 2)
    assert components[-3:] == [9, 9, 0] and components[1:4] == [1, 1, 1]
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert collect_sorted_tuples(simhash_groups(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("radius, segment_count", [(2, 1), (3, 7)])
def test_tile_pair_pruning_preserves_components(spark, radius, segment_count):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1] + [rng.getrandbits(64) for _ in range(20)]
    for _ in range(300):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randrange(radius + 3))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints += [fingerprints[50]] * 150
    rng.shuffle(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    table = pa.table({"doc_id": range(len(signed)), "fingerprint": signed})
    grouped_df = group_fingerprints(
        spark.createDataFrame(table), radius, segment_count, tile_size=4
    )
    assert collect_sorted_tuples(grouped_df, "doc_id", "component_id") == list(
        enumerate(brute_force_components(fingerprints, radius))
    )


def test_long_chain_forms_single_component(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = pa.table(
        {
            "node": list(map(max, chain, chain[1:])),
            "other": list(map(min, chain, chain[1:])),
        }
    )
    assert collect_sorted_tuples(
        connected_components(spark.createDataFrame(edges))
    ) == [(node, 0) for node in range(1, 40)]


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    first_text = generate_text(1, 40)
    second_text = generate_text(2, 40)
    docs_df = documents(
        spark,
        [
            (5, first_text),
            (3, first_text),
            (3, first_text),
            (None, first_text),
            (4, second_text),
            (7, None),
            (6, ""),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, first_text),
        (3, first_text),
        (4, second_text),
        (6, ""),
    ]


def test_segment_count_increases_with_corpus_size():
    counts = [choose_segment_count(10**power, radius=2) for power in (2, 5, 8, 11)]
    assert counts[0] == 1 and counts == sorted(set(counts))


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
