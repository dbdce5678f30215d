"""Report queries that run the corpus operators on full tables in a data directory, replacing long texts with digests.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet``
(page_id, url, html) and ``embeddings.parquet`` (vec_id, embedding).
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from phenorisk.llm import bpe
from phenorisk.llm.centroids import cluster_vectors
from phenorisk.llm.fill_in_middle import fill_in_middle, restored
from phenorisk.llm.html_extraction import extract_main_text, fit_block_classifier
from phenorisk.llm.lm_scoring import score_corpus
from phenorisk.llm.mixing import assign_cyclic_weights, plan_mix
from phenorisk.llm.quality import evaluate_quality
from phenorisk.llm.secret_scan import NOVEL, PATTERN_KINDS, find_secrets
from phenorisk.llm.simhash import find_near_duplicate_groups
from phenorisk.llm.substring_dedup import remove_repeats
from phenorisk.llm.vector_search import nearest_by_inner_product

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path to ``TOKENIZER_FILE`` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and its spans, formatted as ``kind:start:end``.

    ``base_sha256`` hashes the spans of the full regex matches; ``spans`` also includes compression-based detections.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        size(filter_spans(NOVEL)).cast("long").alias("n_novel"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 13
) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a digest of the rest."""
    deduplicated = remove_repeats(read_corpus_table(spark, data_dir), min_words)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out 20% by id hash."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_corpus(read_corpus_table(spark, data_dir), held_out)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text with boilerplate removed, and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    texts = read_corpus_table(spark, data_dir).select("doc_id", "text")
    encoded = bpe.encode(
        texts,
        tokenizer_path or get_default_tokenizer_path(),
        packed=True,
        with_decoded=True,
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for a corpus-sized mix with weights 1, 2, 3 and at most 3 epochs."""
    docs = read_corpus_table(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, whether it is kept, and which signals are outliers for its group."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).withColumn(
        "outliers", array_join("outliers", ",")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each vector whose id is divisible by ``every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(
        vectors.filter(col("vec_id") % every == 0), vectors, k
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash as 16 hex digits, and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster (k=8), its squared distance, the inertias and a digest of its centroid."""
    clusters = cluster_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clusters.centroids
    ]
    return clusters.members.withColumn(
        "centroid_sha256", lit(digests).cast("array<string>")[col("cluster")]
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return fill_in_middle(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        sha2("text", 256).alias("output_sha256"),
        sha2(restored(col("text"), col("form")), 256).alias("restored_sha256"),
    )
