"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

Training uses iterative parameter mixing (McDonald et al., 2010). Texts are hash-partitioned into rounds and shards.
In each round, every shard runs gradient descent from the current weights, and the weight deltas are averaged by
tree aggregation and applied. Training runs for a single epoch, and the model is independent of input partitioning.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, floor, lit, pmod, xxhash64

from phenorisk.llm.maxent import SUBCLASSES, WIDTH, Maxent
from phenorisk.llm.shuffles import checkpoint_and_release, bind_group_function
from phenorisk.llm.text import slice_batches
from phenorisk.llm.vocabulary import (
    MAX_COMMON_TOKENS,
    SMOOTHING,
    Vocabulary,
    build_vocabulary,
    decode_outputs,
    encode_texts,
)

# Number of blocks the weight table is split into for averaging, and the maximum shards one task averages per block.
_BLOCKS, _FAN_IN = 64, 64
_DELTA_SCHEMA = "shard long, block long, change binary"
_SCORING_TOKENS = 2**22


@dataclass(frozen=True)
class TrainingConfig:
    # Each of the five features has 2 ** table_bits rows of 32 bytes. They are broadcast and collected in each round.
    table_bits: int = 17
    rounds: int = 3
    # Average tokens per shard. Each shard must fit in a single task's memory.
    shard_tokens: int = 2**21
    max_common_tokens: int = MAX_COMMON_TOKENS
    seed: int = 42


def _serialize_deltas(
    shard_id: int, block_ids: Sequence[int], deltas: Iterable[np.ndarray]
) -> pa.Table:
    serialized = [
        delta.clip(max=np.finfo(np.float16).max).astype("<f2").tobytes()
        for delta in deltas
    ]
    return pa.table(
        {"shard": [shard_id] * len(block_ids), "block": block_ids, "change": serialized}
    )


def _deserialize_deltas(rows: pa.Table) -> Iterator[np.ndarray]:
    for serialized in rows["change"]:
        yield np.frombuffer(serialized.as_buffer(), "<f2").astype(np.float32).reshape(
            -1, WIDTH
        )


def _train_shard(start: Broadcast, output_type: np.dtype, texts: pa.Table) -> pa.Table:
    model = Maxent(**start.value)
    model.learn(*decode_outputs(texts.sort_by("lot")["outputs"], output_type))
    blocks = zip(
        np.split(start.value["weights"], _BLOCKS), np.split(model.weights, _BLOCKS)
    )
    return _serialize_deltas(
        texts["shard"][0].as_py(),
        range(_BLOCKS),
        (after - before for before, after in blocks),
    )


def _average_block_deltas(rows: pa.Table) -> pa.Table:
    """Average one block's deltas across shards, weighting each row by the shard's update count for that row."""
    weighted_sum = update_counts = 0
    for delta in _deserialize_deltas(rows.sort_by("shard")):
        weighted_sum = weighted_sum + delta[:, :SUBCLASSES] * delta[:, SUBCLASSES:]
        update_counts = update_counts + delta[:, SUBCLASSES:]
    mean_delta = np.hstack(
        [
            weighted_sum / np.where(update_counts > 0, update_counts, 1),
            update_counts / len(rows),
        ]
    )
    return _serialize_deltas(
        rows["parent"][0].as_py(), rows["block"][:1].to_pylist(), [mean_delta]
    )


def train(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig = TrainingConfig(),
) -> Maxent:
    """Fit the model on ``encoded_df``, which must contain the texts that ``vocabulary`` was built from."""
    model = Maxent.untrained(
        vocabulary.masses, config.table_bits, vocabulary.bounds, vocabulary.groups
    )
    n_shards = max(
        1, math.ceil(vocabulary.total / (config.rounds * config.shard_tokens))
    )
    texts_df = encoded_df.select(
        xxhash64(lit(config.seed), "carried", "outputs").alias("lot"), "outputs"
    )
    bucket = pmod("lot", config.rounds * n_shards)
    texts_df = texts_df.withColumn("shard", floor(bucket / config.rounds).cast("int"))
    for round_idx in range(config.rounds):
        model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(vars(model))
        shard_groups = (
            texts_df.filter(bucket % config.rounds == round_idx)
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
        )
        train_fn = bind_group_function(
            _train_shard, model_broadcast, vocabulary.output_type
        )
        deltas_df = shard_groups.applyInArrow(train_fn, _DELTA_SCHEMA)
        n_partials = n_shards
        while n_partials > 1:
            n_partials = math.ceil(n_partials / _FAN_IN)
            deltas_df = deltas_df.withColumn("parent", col("shard") % n_partials)
            deltas_df = deltas_df.groupBy("parent", "block").applyInArrow(
                _average_block_deltas, _DELTA_SCHEMA
            )
        mean_deltas = checkpoint_and_release(deltas_df).toArrow().sort_by("block")
        model_broadcast.unpersist()
        for block, delta in zip(
            np.split(model.weights, _BLOCKS), _deserialize_deltas(mean_deltas)
        ):
            block += delta
    return model


def score(encoded_df: DataFrame, vocabulary: Vocabulary, model: Maxent) -> DataFrame:
    """Return the passthrough columns of ``encoded_df`` plus the counts and scores described in ``score_corpus``."""
    model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(vars(model))
    output_type = vocabulary.output_type

    @arrow_udf("double")
    def score_udf(encoded_outputs: pa.Array) -> pa.Array:
        maxent = Maxent(**model_broadcast.value)
        batch_scores = [np.empty(0)]
        for batch in slice_batches(
            [pa.record_batch({"outputs": encoded_outputs})],
            "outputs",
            _SCORING_TOKENS * output_type.itemsize,
        ):
            batch_scores.append(
                maxent.log10_probabilities(
                    *decode_outputs(batch["outputs"], output_type)
                )
            )
        return pa.array(np.concatenate(batch_scores))

    log_total = math.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1))
    return encoded_df.select(
        "carried.*",
        "n_tokens",
        "n_known",
        lit(vocabulary.total).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        score_udf("outputs").alias("score"),
    )


def score_corpus(
    docs_df: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on all texts that are not ``held_out``, and score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``. The scores are the log10 probability of the full, untruncated text under a smoothed
    unigram baseline and under the model, respectively. Use ``score / n_tokens`` to compare texts.

    Null or empty text is encoded as a single end token. A null ``held_out`` is treated as false. Duplicate rows and
    rows with a null id are all counted and returned. If the training set is empty, every token is out of vocabulary.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts_df = docs_df.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    vocabulary = build_vocabulary(
        texts_df.filter("NOT held_out"), config.max_common_tokens
    )
    encoded_df = encode_texts(texts_df, vocabulary)
    return score(
        encoded_df,
        vocabulary,
        train(encoded_df.filter("NOT carried.held_out"), vocabulary, config),
    )
