"""Weighted source mixing with a cap on the number of epochs per source.

Target word counts are computed by capped water-filling. Each source is repeated for as many full epochs as fit in
its target, and the remainder is sampled from its documents in a seeded random order. Sampling uses a single cutoff
per source, so the documents themselves are never sorted or shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from phenorisk.functions.draws import uniform
from phenorisk.llm.shuffles import join_lookup_table
from phenorisk.llm.text import split_words
from phenorisk.operators.ordering import number_rows
from phenorisk.sources.scratch import checkpoint

# Word counts are aggregated into this many draw buckets per source; only draws in the cutoff's bucket are sorted.
_DRAW_BUCKETS = 4096


@dataclass(frozen=True)
class MixConfig:
    # Total word budget, as a multiple of the corpus word count.
    share: float = 1.0
    # Cap on each source's target, as a multiple of its size.
    max_epochs: float = 3.0
    seed: int = 42

    def draw(self) -> Column:
        return uniform(self.seed, "mix", "doc_id").alias("draw")


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return struct("source").alias("key")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    return ranked.select(
        "source",
        lit(list(cycle))[((col("rank") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def water_fill(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` column computed from ``source_size`` and ``weight`` by capped water-filling.

    Each target is the source's weight times a shared level. Sources over capacity are clamped and the level is raised
    to redistribute the excess, until no more overflow. If every source is clamped, the mix is smaller than requested.
    """
    capacity = col("source_size") * float(config.max_epochs)
    level, num_clamped = 0.0, None
    while True:
        over_cap = col("weight") * level > capacity
        stats = sources.agg(
            count_if(over_cap).alias("clamped"),
            (
                F.sum("source_size") * float(config.share)
                - F.sum(when(over_cap, capacity).otherwise(0))
            ).alias("words"),
            F.sum(when(~over_cap, col("weight"))).alias("weight"),
        ).first()
        if stats.clamped == num_clamped or not stats.weight:
            return sources.withColumn("target", least(col("weight") * level, capacity))
        level = max(level, stats.words / stats.weight)
        num_clamped = stats.clamped


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, bucket_sizes: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Compute the draw cutoff per source that brings the sampled word count closest to its ``remainder``."""

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(Window.partitionBy("key").orderBy(order_col)) - col(
            "words"
        )

    remaining_words = (col("remainder") - sum_preceding_words("range")).alias("wanted")
    bucket_budgets = bucket_sizes.join(remainders, "key").select(
        "key", "range", "words", remaining_words
    )
    cutoff_buckets = bucket_budgets.filter(
        (col("wanted") > 0) & (col("wanted") <= col("words"))
    ).drop("words")

    docs_by_draw = doc_sizes.join(cutoff_buckets, ["key", "range"]).groupBy(
        "key", "range", "wanted", "draw"
    )
    over_budget = sum_preceding_words("draw") + col("words") / 2 > col("wanted")
    flagged = docs_by_draw.agg(F.sum("size").alias("words")).withColumn(
        "left_out", when(over_budget, col("draw"))
    )
    bucket_end = (F.max("range") + 1) / _DRAW_BUCKETS
    return flagged.groupBy("key").agg(
        coalesce(F.min("left_out"), bucket_end).alias("cutoff")
    )


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    sizes = docs.select(
        "doc_id",
        _source_key(),
        size(split_words("text")).cast("long").alias("size"),
        config.draw(),
    )
    return checkpoint(sizes).withColumn("range", floor(col("draw") * _DRAW_BUCKETS))


def _with_copies(
    df: DataFrame, doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Join per-source quotas to ``df`` and add a ``copies`` column. ``df`` must have ``key`` and ``draw``."""
    bucket_sizes = doc_sizes.groupBy("key", "range").agg(F.sum("size").alias("words"))
    source_weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    targets = water_fill(
        checkpoint(sources.withColumn("weight", greatest("weight", lit(0.0)))), config
    )

    quotas = targets.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )
    remainders = quotas.select(
        "key", (col("target") - col("epochs") * col("source_size")).alias("remainder")
    )
    quotas = quotas.join(
        _compute_sampling_cutoffs(doc_sizes, bucket_sizes, remainders), "key", "left"
    )
    copies = col("epochs") + when(col("draw") < col("cutoff"), 1).otherwise(0)
    return join_lookup_table(df, quotas, "key", "draw").withColumn(
        "copies", copies.cast("int")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` for each row.

    Sizes are word counts, and ``taken`` is ``copies`` times ``size``. Documents are never truncated, so a source
    misses its target by at most half the word count of one draw. The result is deterministic given the rows and seed.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source. Sources with a missing,
    null or negative weight are not sampled; if a source has several weights, the largest is used. Null or empty text
    has size 0. Rows with the same id, including null, are all counted and share one random draw. Other columns are
    ignored, and empty input produces empty output.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = _with_copies(doc_sizes, doc_sizes, weights, config)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "key.source", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` count from ``plan_mix``, preserving all columns."""
    keyed_docs = docs.select(struct("*").alias("row"), _source_key(), config.draw())
    plan = _with_copies(keyed_docs, _compute_doc_sizes(docs, config), weights, config)
    return plan.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )
