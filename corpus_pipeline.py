"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last return the
``documents`` schema. Every stage processes untruncated text, preserves extra columns, and returns an empty result
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from phenorisk.llm import bpe
from phenorisk.llm.mixing import assign_cyclic_weights, mix_sources
from phenorisk.llm.quality import filter_by_quality
from phenorisk.llm.queries import get_default_tokenizer_path, read_corpus_table
from phenorisk.llm.secret_scan import redact_secrets
from phenorisk.llm.simhash import drop_near_duplicates
from phenorisk.sources.scratch import new_run_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, and thresholds are inclusive.
    Duplicate rows and rows with a null id are each evaluated on their own text.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near duplicates.

    Null and empty texts form one group. Exact duplicate rows are kept once, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``.

    All rows are kept, including duplicates. Overlapping secrets share one mask. Null text stays null, as does its
    ``n_chars``.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights. Upsampled copies keep their id.

    Null and empty texts have zero weight and are sampled like any other. A null source sorts last. Within a source,
    rows with the same id, or a null id, are sampled the same number of times.
    """
    return mix_sources(docs, assign_cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and their decoded text.

    Null and empty texts produce no tokens. All rows are kept, and output columns overwrite input columns of the same
    name.
    """
    return bpe.encode(docs, get_default_tokenizer_path(), with_decoded=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is written under ``spark.checkpoint.dir`` and reread."""
    docs = read_corpus_table(spark, sf_dir)
    run_dir = new_run_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
