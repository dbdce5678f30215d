"""Helpers for building small synthetic corpora."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = """_salt _block carried cell component_id copies count decoded draw fingerprint group held_out host kept key
    n_tokens n_words node rank removed repeat row rule score size spans token_ids vector words""".split()

# Covers null, empty and blank text, and characters that resemble ASCII whitespace or letters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "É\xa0é \u2003 \x1f \x85 İ\u212a 😀 a\x00b",
]


def create_test_df(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame, padding short rows with nulls and adding columns that collide with operator column names."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_test_df(spark, DOCUMENT_SCHEMA, rows)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def generate_text(seed: int, word_count: int, vocabulary: int = 5000) -> str:
    """Generate space-separated random words, three to six characters long by default."""
    rng = random.Random(seed)
    return " ".join(f"wo{rng.randrange(vocabulary)}" for _ in range(word_count))
