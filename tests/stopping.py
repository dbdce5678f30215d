"""Fault injection helpers that interrupt a job immediately after its writes are committed."""

from collections.abc import Callable
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from phenorisk.sources.commits import CommitLog


class SimulatedInterruption(Exception):
    pass


def run_with_restarts(
    job: Callable[[], DataFrame], stops_per_table: int = 2
) -> DataFrame:
    """Restart ``job`` until it completes, interrupting it after each of every table's first ``stops_per_table`` commits."""
    original_publish = CommitLog.publish
    interruptions = []

    def publish_then_interrupt(log: CommitLog, record: dict) -> None:
        original_publish(log, record)
        if log.version <= stops_per_table:
            raise SimulatedInterruption("stopped by the test")

    with patch.object(CommitLog, "publish", publish_then_interrupt):
        while True:
            try:
                result = job()
            except (SimulatedInterruption, StreamingQueryException) as error:
                assert "stopped by the test" in str(error)
                interruptions.append(error)
            else:
                assert interruptions
                return result
