"""Partitioning schemes and the compaction policy for stored tables."""

import math
import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod, trunc, xxhash64

# Compact a partition's small folders into one once it has this many of similar size.
MAX_SMALL_FOLDERS = 8
SMALL_FOLDER_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Layout:
    """The key and partitioning scheme of a stored table.

    ``key`` lists the non-null columns used to match rows for upserts and deletes; it need not be unique.
    ``partition`` is an SQL expression over those columns and must have low cardinality. Most tables are instead
    partitioned with :meth:`by_period` or :meth:`by_hash`.
    """

    key: Sequence[str] = ()
    partition: str | None = None
    day: str | None = None
    period: str | None = None
    buckets: int | None = None

    @classmethod
    def by_period(
        cls, period: str, date_column: str, key: Sequence[str] = ()
    ) -> "Layout":
        """Partition a history table by the day, week, month, quarter or year of ``date_column``."""
        return cls(key, day=date_column, period=period)

    @classmethod
    def by_hash(cls, *key: str) -> "Layout":
        """Hash-partition a current-state table by key. The bucket count scales with the table size."""
        return cls(key, buckets=1)

    @property
    def is_divided(self) -> bool:
        return bool(self.partition or self.period or self.buckets)

    def sized_for(self, row_count: int) -> "Layout":
        """Return a copy sized for ``row_count``: 32 buckets for ten thousand rows, 32,768 for ten billion.

        An update rewrites the buckets of its keys, while a scan opens all. Square-root scaling keeps both costs low.
        """
        return replace(
            self, buckets=2 ** max(0, math.isqrt(row_count).bit_length() - 2)
        )

    def partition_name(self) -> Column:
        if self.buckets:
            return pmod(xxhash64(*self.key), self.buckets).cast("string")
        return (
            self.period_start(self.dates())
            if self.period
            else expr(self.partition or "0")
        ).cast("string")

    def dates(self) -> Column:
        if self.day is None:
            raise ValueError(
                "Only a table that is divided by period can be read by date."
            )
        return col(self.day).cast("date")

    def period_start(self, day: Column) -> Column:
        return day if self.period == "day" else trunc(day, self.period)

    def within(
        self,
        date_from: date | None,
        date_to: date | None,
        partition: Column | None = None,
    ) -> Column:
        """Build an inclusive date range predicate with optional bounds. Pass ``partition`` for partition pruning."""
        predicate = lit(True)
        for bound, compare in ((date_from, operator.ge), (date_to, operator.le)):
            if bound is not None:
                predicate &= compare(self.dates(), bound)
                if partition is not None:
                    predicate &= compare(
                        partition.cast("date"), self.period_start(lit(bound))
                    )
        return predicate


class PartitionFolder(NamedTuple):
    """The files produced by one write to one partition."""

    partition: str
    write: str
    size: int


def select_folders_to_compact(
    folders: Iterable[PartitionFolder],
) -> list[PartitionFolder]:
    """Select the small folders that are due for compaction.

    No folder exceeds half of its partition's selected bytes, so each row is rewritten only O(log n) times.
    """
    candidates_by_partition = defaultdict(list)
    for folder in sorted(folders, key=lambda folder: folder.size):
        if folder.size < SMALL_FOLDER_BYTES:
            candidates_by_partition[folder.partition].append(folder)
    for group in candidates_by_partition.values():
        while group and 2 * group[-1].size > sum(folder.size for folder in group):
            group.pop()
    return [
        folder
        for group in candidates_by_partition.values()
        if len(group) >= MAX_SMALL_FOLDERS
        for folder in group
    ]
