"""Transactional Parquet tables that can be read while a job updates them.

Plain Parquet cannot update several directories atomically, and a job that overwrites its own input
loses data if it fails midway. Each write therefore goes to its own directories::

    <location>/part=2025-02-03/write=<id>/*.parquet
    <location>/_commits/00000007.json

and becomes visible when a commit file references them. Uncommitted writes are never read. Files are
never deleted: a retention policy may remove data that ``live_folders`` no longer lists. A table
supports one writer at a time.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailgauge.sources.files import HadoopDirectory

# Spark's partition name for null values, e.g. rows with no timestamp in a date-partitioned table.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TransactionalTable:
    """A partitioned Parquet table with atomic commits.

    With ``sorted_by``, writes are rebalanced into few files per partition, sorted by those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        partition_expr: Column | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._folder = HadoopDirectory(spark, location)
        self._partition = F.lit("all") if partition_expr is None else partition_expr
        self._sorted_by = sorted_by
        self._version = 0

    def version(self) -> int:
        """Return the current table version, which is the number of commits so far."""
        # A stream produces too many commits to list, so find the latest by exponential search.
        step = 1
        while step:
            if self._folder.has(_get_commit_path(self._version + step)):
                self._version, step = self._version + step, step * 2
            else:
                step //= 2
        return self._version

    def note(self, version: int | None = None) -> dict[str, Any]:
        """Return the writer's commit metadata for a version, by default the latest."""
        return self._commit(version)["note"]

    def partitions(self) -> list[str]:
        """Return the names of the partitions that contain committed rows."""
        return sorted(self._commit()["writes"])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that ``df`` would be written to."""
        values = df.select(self._partition.alias("part")).distinct()
        names = values.select(F.col("part").cast("string")).fillna(NULL_PARTITION)
        return sorted(name for (name,) in names.collect())

    def live_folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current snapshot's data directories, optionally limited to ``partitions``."""
        writes = self._commit()["writes"]
        return [
            self._folder.path(f"part={name}/write={write_id}")
            for name in (writes if partitions is None else partitions)
            for write_id in writes.get(name, [])
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        if paths := self.live_folders(partitions):
            return self._spark.read.schema(self.schema).parquet(*paths)
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self._spark.range(0).select(*null_columns).limit(0)

    def commit(
        self,
        df: DataFrame,
        replacing: Iterable[str] = (),
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically append rows and drop the existing rows of the partitions in ``replacing``.

        ``note`` is saved as commit metadata, so a job can recover its progress after a restart.
        """
        version, write_id = self.version(), uuid4().hex
        df = df.select(*self.schema.names, self._partition.alias("part"))
        if self._sorted_by:
            df = df.hint("rebalance", "part").sortWithinPartitions(
                "part", *self._sorted_by
            )
        writer = df.withColumn("write", F.lit(write_id)).write.partitionBy(
            "part", "write"
        )
        writer.parquet(self._folder.location, mode="append")
        writes = self._commit(version)["writes"]
        for name in replacing:
            writes.pop(name, None)
        for write_dir in self._folder.glob(f"part=*/write={write_id}"):
            writes.setdefault(write_dir.split("/")[0].removeprefix("part="), []).append(
                write_id
            )
        commit_json = json.dumps({"writes": writes, "note": dict(note or {})})
        self._folder.create_text(_get_commit_path(version + 1), commit_json)

    def _commit(self, version: int | None = None) -> dict[str, Any]:
        version = self.version() if version is None else version
        if version == 0:
            return {"writes": {}, "note": {}}
        return json.loads(self._folder.read_text(_get_commit_path(version)))


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


class MergeOnReadTable:
    """A merge-on-read report table with one row per key. Upserts write only the changed rows.

    Reads return the latest row for each key. The table is compacted every ``compact_every``
    upserts, so a key never has more than that many stored versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self._table = TransactionalTable(
            spark, location, f"{schema}, _version long, _removed boolean"
        )
        self._keys = keys
        self._compact_every = compact_every

    def note(self) -> dict[str, Any]:
        """Return the writer's commit metadata for the latest upsert."""
        return self._table.note()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._table.read()).drop("_version", "_removed")

    def upsert(
        self,
        df: DataFrame,
        remove_if: Column | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Insert or replace one row per key. Where ``remove_if`` is true, delete the key."""
        version = self._table.version() + 1
        changes = df.withColumns(
            {
                "_version": F.lit(version).cast("long"),
                "_removed": F.lit(False) if remove_if is None else remove_if,
            }
        ).select(*self._table.schema.names)
        if version % self._compact_every:
            self._table.commit(changes, note=note)
        else:
            compacted = self._current(self._table.read().unionByName(changes))
            self._table.commit(compacted, replacing=self._table.partitions(), note=note)

    def _current(self, history: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("_version"))
        )
        return (
            history.withColumn("_age", version_rank)
            .filter("_age = 1 AND NOT _removed")
            .drop("_age")
        )
