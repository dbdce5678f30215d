"""Test that Bloom filtering before a join has no false negatives and few false positives."""

from phenorisk.operators.sieve import split_by_bloom_filter
from phenorisk.sources import table
from phenorisk.sources.layout import Layout
from tests.tables import collect_sorted_tuples


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(5000), spark.range(0, 5000, 50).selectExpr("int(id) AS id")
    )
    assert (
        set(collect_sorted_tuples(candidates_df))
        >= {(key,) for key in range(0, 5000, 50)}
        and candidates_df.count() < 110
    )
    assert collect_sorted_tuples(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_tuples(spark.range(5000))


def test_bloom_filtered_merge_preserves_unmatched_duplicates_and_null_keys(
    spark, store_dir, monkeypatch
):
    def create_df(*rows):
        return spark.createDataFrame(rows, "id long, value int")

    monkeypatch.setattr(table, "SIFTED_BYTES", 0)
    stored_table = table.StoredTable(spark, store_dir, Layout(["id"]))
    stored_table.replace(create_df((None, 0), (1, 0), (1, 0), (2, 0), (2, 0), (3, 0)))
    stored_table.merge(create_df((2, 1), (4, 1)), remove=create_df((3, 0)))
    assert collect_sorted_tuples(stored_table.read()) == [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 1),
        (4, 1),
    ]
