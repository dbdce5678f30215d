"""Test the intermediate data that training steps write to disk between passes."""

from pathlib import Path
from urllib.parse import urlparse
from phenorisk.model.training_set import standardise_training_rows, build_training_rows
from phenorisk.settings import RUN_DATE
from phenorisk.sources.store import read_history


def spy_on_vector_types(monkeypatch, module, function_name):
    """Patch a module's function and return a list that records the input ``vector`` column's type on each call."""
    vector_types = []
    original = getattr(module, function_name)

    def spy(df, *args):
        vector_types.append(dict(df.dtypes)["vector"])
        return original(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return vector_types


def test_training_rows_are_compressed_on_disk(spark, small_dir):
    training_df, _ = build_training_rows(read_history(spark, small_dir), RUN_DATE)
    size_bytes = sum(
        Path(urlparse(file_uri).path).stat().st_size
        for file_uri in training_df.inputFiles()
    )
    assert 0 < size_bytes < 8 * len(training_df.columns) * training_df.count()
