"""Test helpers for checking the shuffle files left on disk by a local Spark session."""

import os
import time
from contextlib import contextmanager, suppress
from pathlib import Path


def _get_shuffle_file_sizes(spark) -> dict[str, int]:
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file.name] = os.path.getsize(file)
    return sizes


@contextmanager
def leaves_shuffled(spark, at_most: int):
    """Assert that shuffles created inside the context leave at most ``at_most`` bytes on disk.

    Polls for up to five seconds because Spark deletes shuffle files asynchronously.
    """
    existing_files = _get_shuffle_file_sizes(spark)
    yield
    deadline = time.monotonic() + 5
    while (
        remaining_bytes := sum(
            size
            for name, size in _get_shuffle_file_sizes(spark).items()
            if name not in existing_files
        )
    ) > at_most:
        assert time.monotonic() < deadline, f"{remaining_bytes} bytes are left"
        time.sleep(0.1)
