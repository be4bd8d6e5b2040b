"""Parquet tables updated in numbered batches, each committed atomically across all tables.

Layout::

    <folder>/<table>/batch=<n>/         rows written to the table by batch n
    <folder>/<table>.merged/batch=<n>/  compacted snapshot of an upsert table as of batch n
    <folder>/_commits/<n>               empty commit marker that makes batch n visible

A batch never modifies another batch's files, so an interrupted job leaves the tables unchanged and
a retry overwrites only its own uncommitted output. Each folder supports one writer at a time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from wharfline.operators.joins import lookup_join, prefilter
from wharfline.operators.partitioning import materialize_with_size
from wharfline.operators.ranking import first_per_group, desc_with_tiebreakers
from wharfline.sinks.reports import write_parquet
from wharfline.sinks.tables import set_table_location
from wharfline.storage import create_marker, list_names

# Upsert tables are compacted after this many change batches to limit read amplification.
MAX_CHANGE_BATCHES = 16


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. `schema` is a DDL string."""

    schema: str
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class OverwriteTable:
    """A table that is fully overwritten by each batch."""

    schema: str


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per non-null `key`. Each batch writes only new or updated rows."""

    schema: str
    key: Sequence[str]


class BatchStore:
    """Named `tables` in one folder. Each batch must write to every table, even with no rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, AppendTable | OverwriteTable | UpsertTable],
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = tables
        markers = list_names(spark, f"{folder}/_commits")
        self.batches = sorted(int(name) for name in markers if name.isdigit())

    @property
    def next_batch(self) -> int:
        """The batch ID following the last committed batch."""
        return max(self.batches, default=-1) + 1

    def write(self, batch_id: int, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` to a table as part of an uncommitted batch and read them back."""
        if batch_id < self.next_batch:
            raise ValueError(f"{self.folder} is already past batch {batch_id}")
        table = self.tables[name]
        columns = StructType.fromDDL(table.schema).names
        partition_by = table.partition_by if isinstance(table, AppendTable) else ()
        folder = f"{self.folder}/{name}/batch={batch_id}"
        batch_df = write_parquet(rows.selectExpr(*columns), folder, partition_by)
        if (
            isinstance(table, UpsertTable)
            and len(self._in_use(name)[1]) >= MAX_CHANGE_BATCHES
        ):
            snapshot_df = batch_df.unionByName(
                self.read(name).join(batch_df, [*table.key], "left_anti")
            )
            write_parquet(snapshot_df, f"{self.folder}/{name}.merged/batch={batch_id}")
        return batch_df

    def commit(self, batch_id: int) -> None:
        """Create the commit marker that makes all of the batch's writes visible."""
        create_marker(self.spark, f"{self.folder}/_commits/{batch_id}")
        self.batches.append(batch_id)

    def publish(self, prefix: str) -> None:
        """Point a catalog table ``<prefix><name>`` at the latest batch of each overwrite table."""
        for name, table in self.tables.items():
            if isinstance(table, OverwriteTable):
                folder = f"{self.folder}/{name}/batch={self.batches[-1]}"
                set_table_location(self.spark, prefix + name, table.schema, folder)

    def read(self, name: str, needed: DataFrame | None = None) -> DataFrame:
        """Read a table as of the last committed batch.

        Args:
            needed: for an upsert table, a DataFrame containing every key the caller will look up.
                Rows with other keys may be filtered out.
        """
        table = self.tables[name]
        snapshot_ids, batch_ids = self._in_use(name)
        if not isinstance(table, UpsertTable):
            return self._read(name, name, batch_ids).drop("batch")
        if snapshot_ids:
            base_df = self._read(name, f"{name}.merged", snapshot_ids)
        else:
            base_df, batch_ids = self._read(name, name, batch_ids[:1]), batch_ids[1:]
        key, changes_df = [*table.key], self._read(name, name, batch_ids)
        if needed is not None and self.batches:
            needed, size = materialize_with_size(needed.select(key))
            base_df, changes_df = (
                prefilter(df, needed, key, size) for df in (base_df, changes_df)
            )
        if not batch_ids:
            return base_df.drop("batch")
        # For small change sets, the keys are broadcast to avoid shuffling the base table.
        unchanged_df = lookup_join(base_df, changes_df.select(key), key, "left_anti")
        return unchanged_df.union(
            first_per_group(changes_df, key, desc_with_tiebreakers("batch"))
        ).drop("batch")

    def obsolete_folders(self) -> list[str]:
        """List the folders that `read` no longer uses. In-flight readers may still need them."""
        folders = []
        for name in self.tables:
            obsolete_ids = sorted(set(self.batches) - set(self._in_use(name)[1]))
            folders += [f"{name}/batch={batch_id}" for batch_id in obsolete_ids]
            folders += [
                f"{name}.merged/batch={batch_id}"
                for batch_id in self._rewrites(name)[:-1]
            ]
        return [f"{self.folder}/{folder}" for folder in folders]

    def _in_use(self, name: str) -> tuple[list[int], list[int]]:
        """Return the IDs of the table's latest snapshot, if any, and its other active batches."""
        if isinstance(self.tables[name], OverwriteTable):
            return [], self.batches[-1:]
        snapshot_ids = self._rewrites(name)[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self.batches
            if batch_id > max(snapshot_ids, default=-1)
        ]

    def _rewrites(self, name: str) -> list[int]:
        snapshot_folders = set(list_names(self.spark, f"{self.folder}/{name}.merged"))
        return [
            batch_id
            for batch_id in self.batches
            if f"batch={batch_id}" in snapshot_folders
        ]

    def _read(self, name: str, subfolder: str, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.tables[name].schema}, batch bigint"
        if not batch_ids:
            null_array = lit(None).cast(
                f"array<{StructType.fromDDL(schema).simpleString()}>"
            )
            return self.spark.range(1).limit(0).select(inline(null_array))
        base_path = f"{self.folder}/{subfolder}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/batch={batch_id}" for batch_id in batch_ids)
        )
