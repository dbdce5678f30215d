"""Partitioned Parquet tables with atomic commits, whose write cost scales with the size of the change.

Overwriting a folder is neither atomic nor safe for concurrent readers. Every write therefore creates new folders
``write=<id>/part=<name>``, then commits a manifest of the folders that make up the table. An interrupted job leaves
either the old or the new version, and a read is always a plain scan that supports partition pruning.
"""

import uuid
from collections.abc import Collection
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from phenorisk.operators.sieve import split_by_bloom_filter
from phenorisk.sources.commits import CommitLog, get_subfolder_sizes
from phenorisk.sources.layout import PartitionFolder, Layout, select_folders_to_compact
from phenorisk.sources.scratch import checkpoint

_WRITE, _PART = "write", "part"

# Minimum total folder size, in bytes, for Bloom filtering before a join. Smaller inputs are simply shuffled.
SIFTED_BYTES = 2**22


class StoredTable:
    """A single-writer table stored at ``path``. An existing table keeps the layout it was created with.

    Writes accept ``notes``, metadata such as a batch ID that is committed atomically with the rows. A write with no
    rows, keys or new notes creates no commit. Writes also run maintenance as needed: they compact accumulated small
    folders, and resize the buckets when the table has doubled or halved in size.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = spark
        self.path = path
        self._log = CommitLog(spark, path)
        self._blank = {
            "layout": asdict(layout),
            "folders": [],
            "bucketed_size": 0,
            "notes": {},
        }

    @property
    def exists(self) -> bool:
        return self._log.current is not None

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._log.version

    @property
    def notes(self) -> dict:
        return self._state["notes"]

    @property
    def layout(self) -> Layout:
        return Layout(**self._state["layout"])

    def folders_in_use(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the active Parquet folders, optionally by partition. A retention job may delete inactive folders."""
        return list(map(self._path_of, self._folders(partitions)))

    def read(
        self,
        partitions: Collection[str] | None = None,
        *,
        date_from: date | None = None,
        date_to: date | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition or date. Later writes do not affect it."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        df = self._scan(self._folders(partitions))
        return df.filter(self.layout.within(date_from, date_to, col(_PART))).drop(
            _WRITE, _PART
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could share a key with ``df``, pruned to its partitions and date range."""
        return self._scan_near(df).drop(_WRITE, _PART)

    def changes_since(self, version: int) -> tuple[DataFrame, set[str]]:
        """Return the rows written or rewritten since ``version``, and the partitions that may have lost rows."""
        previous = {
            PartitionFolder(*entry) for entry in self._log.record(version)["folders"]
        }
        current = set(self._folders())
        return self._scan(sorted(current - previous)).drop(_WRITE, _PART), {
            folder.partition for folder in previous - current
        }

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(self._write(df, self.layout), df.schema, notes)

    def replace_partitions(self, df: DataFrame, **notes) -> None:
        """Overwrite only the partitions present in ``df``."""
        df = self._conformed(df)
        new_folders = self._write(df, self.layout)
        replaced_folders = self._folders({folder.partition for folder in new_folders})
        self._publish(
            _exclude_folders(self._folders(), replaced_folders) + new_folders,
            df.schema,
            notes,
        )

    def append(self, df: DataFrame, **notes) -> None:
        """Append ``df`` without checking for duplicate keys."""
        df = self._conformed(df)
        self._publish(self._folders() + self._write(df, self.layout), df.schema, notes)

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows of ``df`` whose keys are not already in the table."""
        if self._folders():
            df = checkpoint(df)
            df = df.join(self.read_near(df), list(self.layout.key), "left_anti")
        self.append(df)

    def merge(self, df: DataFrame, remove: DataFrame | None = None, **notes) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys, and delete stored rows with keys in ``remove``.

        Only folders containing an affected key are rewritten. If all keys are new, the rows are simply appended.
        """
        if not self._folders():
            self.append(df, **notes)
            return
        key_cols = list(self.layout.key)
        df = checkpoint(self._conformed(df))
        keys_df = (
            df.select(key_cols)
            if remove is None
            else df.select(key_cols).unionByName(remove.select(key_cols))
        )
        candidates_df = self._scan_near(keys_df)
        if _size(self._folders()) >= SIFTED_BYTES:
            candidates_df, _ = split_by_bloom_filter(candidates_df, keys_df)
        matched_folder_ids = set(
            candidates_df.join(keys_df, key_cols, "left_semi")
            .select(_PART, _WRITE)
            .distinct()
            .collect()
        )
        affected_folders = [
            folder
            for folder in self._folders()
            if (folder.partition, folder.write) in matched_folder_ids
        ]
        new_folders = self._write(
            df.union(self._spared(affected_folders, keys_df).select(df.columns)),
            self.layout,
        )
        self._publish(
            _exclude_folders(self._folders(), affected_folders) + new_folders,
            self._schema,
            notes,
        )

    @property
    def _state(self) -> dict:
        return self._log.current or self._blank

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(self._schema.names).to(self._schema) if self.exists else df

    def _folders(
        self, partitions: Collection[str] | None = None
    ) -> list[PartitionFolder]:
        folders = (PartitionFolder(*entry) for entry in self._state["folders"])
        return [
            folder
            for folder in folders
            if partitions is None or folder.partition in partitions
        ]

    def _path_of(self, folder: PartitionFolder) -> str:
        return f"{self.path}/{_WRITE}={folder.write}/{_PART}={folder.partition}"

    def _scan(
        self, folders: list[PartitionFolder], schema: StructType | None = None
    ) -> DataFrame:
        """Read ``folders``, including each row's write ID and partition name."""
        schema = (
            StructType([*(schema or self._schema)])
            .add(_WRITE, "string")
            .add(_PART, "string")
        )
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._path_of, folders))
        )

    def _scan_near(self, df: DataFrame) -> DataFrame:
        layout = self.layout
        date_col = layout.dates() if layout.day else lit(None).cast("date")
        # Only one name per partition is collected to the driver.
        partitions, min_date, max_date = df.agg(
            collect_set(layout.partition_name()), F.min(date_col), F.max(date_col)
        ).first()
        return self._scan(self._folders(set(partitions))).filter(
            layout.within(min_date, max_date)
        )

    def _spared(self, folders: list[PartitionFolder], keys_df: DataFrame) -> DataFrame:
        """Return the rows in ``folders`` whose keys are not in ``keys_df``."""
        if _size(folders) < SIFTED_BYTES:
            return self._scan(folders).join(keys_df, keys_df.columns, "left_anti")
        candidates_df, unmatched_df = split_by_bloom_filter(
            self._scan(folders), keys_df
        )
        return unmatched_df.unionByName(
            candidates_df.join(keys_df, keys_df.columns, "left_anti")
        )

    def _write(self, df: DataFrame, layout: Layout) -> list[PartitionFolder]:
        """Write new folders. Rebalancing produces one file per small partition and splits large ones across tasks."""
        write_id = uuid.uuid4().hex
        partitioned_df = df.withColumn(_PART, layout.partition_name())
        path = f"{self.path}/{_WRITE}={write_id}"
        (
            partitioned_df.hint("rebalance", _PART)
            if layout.is_divided
            else partitioned_df
        ).write.partitionBy(_PART).parquet(path)
        sizes = get_subfolder_sizes(self.spark, path)
        return [
            PartitionFolder(name.removeprefix(f"{_PART}="), write_id, size)
            for name, size in sizes.items()
        ]

    def _publish(
        self, folders: list[PartitionFolder], schema: StructType, notes: dict
    ) -> None:
        schema, notes = schema.toNullable(), self.notes | notes
        if self.exists and (folders, schema, notes) == (
            self._folders(),
            self._schema,
            self.notes,
        ):
            return

        def rewrite_folders(
            source_folders: list[PartitionFolder],
        ) -> list[PartitionFolder]:
            return self._write(
                self._scan(source_folders, schema).drop(_WRITE, _PART), layout
            )

        layout, bucketed_size = self.layout, self._state["bucketed_size"]
        if (
            layout.buckets
            and not bucketed_size / 2 <= _size(folders) <= 2 * bucketed_size
        ):
            layout = layout.sized_for(self._scan(folders, schema).count())
            folders = folders if layout == self.layout else rewrite_folders(folders)
            bucketed_size = _size(folders)
        if small_folders := select_folders_to_compact(folders):
            folders = _exclude_folders(folders, small_folders) + rewrite_folders(
                small_folders
            )
        state = {
            "layout": asdict(layout),
            "folders": folders,
            "bucketed_size": bucketed_size,
        }
        self._log.publish(state | {"schema": schema.jsonValue(), "notes": notes})


def _exclude_folders(
    folders: list[PartitionFolder], excluded: Collection[PartitionFolder]
) -> list[PartitionFolder]:
    excluded = set(excluded)
    return [folder for folder in folders if folder not in excluded]


def _size(folders: list[PartitionFolder]) -> int:
    return sum(folder.size for folder in folders)
