import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from phenorisk.llm.queries import get_default_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.tables import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on the given rows and returns its input and each stage's output."""

    def run_pipeline(rows):
        docs_df = documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        monkeypatch.setattr(
            corpus_pipeline, "new_run_folder", lambda _: str(tmp_path / "stages")
        )
        result_df = corpus_pipeline.run(spark, str(tmp_path))
        stage_dfs = (
            spark.read.parquet(str(tmp_path / "stages" / name))
            for name, _ in corpus_pipeline.STAGES[:-1]
        )
        return docs_df, *stage_dfs, result_df

    return run_pipeline


def test_each_stage_consumes_previous_stage_output(run):
    # The password is a dummy test value.
    secret_text, redacted_text = (
        f"{generate_text(1, 99)} password={value}"
        for value in ("notarealone", "[REDACTED]")
    )
    long_text = generate_text(2, 20_000)
    null_id_text = generate_text(3, 100)
    rows = [
        (None, null_id_text),
        (1, secret_text, "en", "a"),
        (1, secret_text, "en", "a"),
        (2, long_text, None, "b"),
    ]
    rows += [
        (3, f"{long_text} more", "en", "b"),
        (4, generate_text(4, 100).replace(" ", "### ")),
        *enumerate(EDGE_CASE_TEXTS, 5),
    ]
    docs_df, filtered_df, deduped_df, redacted_df, mixed_df, tokenized_df = run(rows)

    assert all(
        stage_df.dtypes == docs_df.dtypes
        for stage_df in (filtered_df, deduped_df, redacted_df, mixed_df)
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (None,),
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(deduped_df, "doc_id") == [(None,), (1,), (2,)]
    texts = {None: null_id_text, 1: redacted_text, 2: long_text}
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in texts.items()
    ]
    mixed_doc_ids = [None] * 3 + [1] * 3 + [2]
    assert collect_sorted_tuples(mixed_df, "doc_id", "text", "row") == [
        (doc_id, texts[doc_id], "extra") for doc_id in mixed_doc_ids
    ]
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    expected = [
        (
            doc_id,
            token_ids := tokenizer.encode(texts[doc_id]).ids,
            tokenizer.decode(token_ids),
        )
        for doc_id in mixed_doc_ids
    ]
    assert (
        collect_sorted_tuples(tokenized_df, "doc_id", "token_ids", "decoded")
        == expected
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [None, 1, 1]),
        ("simhash_near_dedup", [None, 1, 2]),
        ("secret_scan", [None, 1, 1, 2, 3, 4]),
        ("source_mixing", [None, 1, 1, 2, 3, 4]),
        ("bpe_encoding", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_unfiltered_rows_in_isolation(spark, name, kept):
    texts = {
        None: generate_text(1, 60),
        1: generate_text(2, 60),
        2: None,
        3: "",
        4: " \n",
    }
    docs_df = documents(spark, [*texts.items(), (1, texts[1])]).withColumn(
        "n_chars", length("text").cast("long")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    assert collect_sorted_tuples(result_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in kept
    ]
    if name == "bpe_encoding":
        assert (
            collect_sorted_tuples(
                result_df.filter("doc_id IN (2, 3)"), "token_ids", "decoded"
            )
            == [([], "")] * 2
        )
    else:
        assert result_df.exceptAll(docs_df).isEmpty()


def test_empty_input(run):
    assert [stage_df.count() for stage_df in run([])] == [0] * 6
