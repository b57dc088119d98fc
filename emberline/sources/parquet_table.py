"""Idempotent, resumable writes to plain Parquet directories."""

import dataclasses
import secrets
import uuid
from collections.abc import Iterable
from functools import cached_property
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.operators.joins import join_null_safe
from emberline.session import DEFAULT_TASK_ROWS, task_rows
from emberline.sources.filesystem import Location, OwnedFolder
from emberline.sources.scratch import scratch_scope, stage_with_counts

MAX_PARTITIONS = 100_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MERGE_PREFIX = "_merge-"
_WRITERS_PER_PARTITION = 4
_KEEP_LAYOUT = "as laid out"

# As multiples of task_rows: the small-file threshold (mean rows per file) and the maximum number of keys to broadcast.
_FILE_SHARE = 0.2
_BROADCAST_SHARE = 10


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that Catalyst recognizes as empty."""
    fields = StructType.fromDDL(schema).fields
    return (
        spark.range(0)
        .limit(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
        )
    )


def would_write_small_files(spark: SparkSession, n_rows: int, n_files: int) -> bool:
    """Return whether the files would be small enough on average to justify a shuffle to compact them."""
    return n_rows <= n_files * _FILE_SHARE * task_rows(spark)


@dataclasses.dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory with an explicit schema. Concurrent writers are not supported.

    Partition values must be dates, numbers or strings that need no escaping. Key comparisons are null-safe.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return self._fields.names

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read all rows, returning an empty DataFrame if the table does not exist."""
        return self._read([self.path] if self.exists() else [])

    def partitions(self) -> list[str]:
        """Return the leaf partition directories without listing their files."""
        pattern = "/".join(
            [self.path, *(f"{column}=*" for column in self.partition_by)]
        )
        depth = len(self.partition_by)
        return [
            "/".join(path.split("/")[-depth:])
            for path in Location(self.spark, pattern).matches()
        ]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions of ``df``. Raises if they exceed ``MAX_PARTITIONS``, a sign of bad timestamps."""
        path_segments = [
            F.concat(
                F.lit(f"{column}="),
                F.coalesce(F.col(column).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for column in self.partition_by
        ]
        paths_df = (
            df.select(*self.partition_by)
            .distinct()
            .select(F.concat_ws("/", *path_segments).alias("folder"))
        )
        partition_rows = paths_df.orderBy("folder").take(MAX_PARTITIONS + 1)
        if len(partition_rows) > MAX_PARTITIONS:
            raise ValueError(
                f"One write would touch more than {MAX_PARTITIONS} partitions of {self.path}."
            )
        return {row.folder for row in partition_rows}

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        existing_paths = []
        for parent, paths in groupby(
            sorted(f"{self.path}/{partition}" for partition in partitions), dirname
        ):
            names = set(Location(self.spark, parent).child_names())
            existing_paths += [path for path in paths if basename(path) in names]
        return self._read(existing_paths, basePath=self.path)

    def replace(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the entire table with ``df``.

        With ``regroup=False`` there is no shuffle: each task writes one file per table partition it has rows for.
        """
        self._writer(df, regroup).option("partitionOverwriteMode", "static").mode(
            "overwrite"
        ).parquet(self.path)

    def replace_partitions(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite only the partitions present in ``df``. See also :meth:`replace`."""
        self._writer(df, regroup).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        # With the default attempt ID, Hadoop would also commit files left behind by a killed append.
        commit_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)
        }
        self._writer(df).options(**commit_options).mode("append").parquet(self.path)

    def unseen(self, df: DataFrame, among: DataFrame | None = None) -> DataFrame:
        """Return rows whose key is not in the table. ``among`` limits the lookup to existing rows that could match."""
        existing = self.read() if among is None else among
        return join_null_safe(
            df.select(self.columns), existing.select(*self.key), self.key, "anti"
        )

    def flag_new(self, df: DataFrame) -> DataFrame:
        """Add an ``is_new`` column that is true for rows whose key is not in the table."""
        self.complete_stopped_merges()
        existing_keys = self.read().select(*self.key, F.lit(False).alias("is_new"))
        return join_null_safe(
            df.select(self.columns), existing_keys, self.key, "left"
        ).fillna(True, ["is_new"])

    def append_new(self, df: DataFrame, among: DataFrame | None = None) -> int:
        """Append the :meth:`unseen` rows and return their count. Skips the write if there are none."""
        self.complete_stopped_merges()
        with scratch_scope():
            new_rows, (n_new,) = stage_with_counts(self.unseen(df, among))
            if n_new:
                self.append(new_rows)
        return n_new

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Apply ``upserts`` and ``deletes`` by key, rewriting only the affected partitions.

        Moving a row to another partition also requires a delete for the old partition. Both inputs
        are read several times. Unchanged rows are copied without a shuffle, unless small files need
        compaction or there are too many matched keys to broadcast.
        """
        if not self.exists():
            self.replace_partitions(upserts)
            return
        self.complete_stopped_merges()
        key_and_partition_cols = [*self.key, *self.partition_by]
        changes = upserts.select(key_and_partition_cols)
        if deletes is not None:
            changes = changes.unionByName(deletes.select(key_and_partition_cols))
        partitions = self.partitions_of(changes)
        target = self.read_partitions(partitions)
        keys = changes.select(*self.key)
        source = upserts.select(self.columns)
        with scratch_scope():
            regroup = would_write_small_files(
                self.spark, target.count(), len(target.inputFiles())
            )
            if not regroup:
                # Inserts match no existing rows. A key-only semi join drops them without shuffling full target rows.
                keys, (n_keys,) = stage_with_counts(
                    join_null_safe(target.select(*self.key), keys, self.key, "semi")
                )
                regroup = n_keys > _BROADCAST_SHARE * task_rows(self.spark)
            if not regroup:
                keys, source = F.broadcast(keys), self._regrouped(source)
            unchanged = join_null_safe(target, keys, self.key, "anti")
            self.rewrite(
                partitions,
                unchanged.unionByName(source),
                may_empty=deletes is not None,
                regroup=regroup,
            )

    def rewrite(
        self,
        partitions: set[str],
        df: DataFrame,
        may_empty: bool = False,
        regroup: bool = True,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from this table.

        Rows are staged before any partition is overwritten, so an interruption causes no data loss.
        Call :meth:`complete_stopped_merges` before reading the table for a rewrite.
        """
        if not partitions:
            return
        staging_dir = OwnedFolder(
            self.spark, f"{self.path}/{_MERGE_PREFIX}{uuid.uuid4().hex}"
        )
        # A task reads a bounded number of files, so small files keep its partition sort in memory. 0 means no limit.
        max_file_rows = 0 if regroup else DEFAULT_TASK_ROWS
        df.to(self._fields).write.option("maxRecordsPerFile", max_file_rows).parquet(
            f"{staging_dir.path}/rows"
        )
        if may_empty:
            emptied_partitions = partitions - self.partitions_of(
                self._rows_aside(staging_dir.path)
            )
            Location(self.spark, f"{staging_dir.path}/emptied").write_text(
                "\n".join(emptied_partitions)
            )
        Location(self.spark, f"{staging_dir.path}/ready").write_text(
            "" if regroup else _KEEP_LAYOUT
        )
        self._apply_merge(staging_dir.path)
        staging_dir.remove()

    def complete_stopped_merges(self) -> None:
        """Recover interrupted merges that were staged but not fully applied."""
        for marker in Location(
            self.spark, f"{self.path}/{_MERGE_PREFIX}*/ready"
        ).matches():
            staging_path = marker.removesuffix("/ready")
            if not Location(self.spark, f"{staging_path}/applied").exists():
                self._apply_merge(staging_path)

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema).toNullable()

    def _apply_merge(self, staging_path: str) -> None:
        regroup = (
            Location(self.spark, f"{staging_path}/ready").read_text() != _KEEP_LAYOUT
        )
        self.replace_partitions(self._rows_aside(staging_path), regroup)
        for partition in (
            Location(self.spark, f"{staging_path}/emptied").read_text().splitlines()
        ):
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partition_by)
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition}")
        Location(self.spark, f"{staging_path}/applied").write_text("")

    def _rows_aside(self, staging_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")

    def _read(self, paths: list[str], **options: str) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*paths)
            .select(self.columns)
        )

    def _writer(self, df: DataFrame, regroup: bool = True) -> DataFrameWriter:
        df = df.to(self._fields)
        if not self.partition_by:
            return df.write
        return (self._regrouped(df) if regroup else df).write.partitionBy(
            *self.partition_by
        )

    def _regrouped(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes few files for small partitions and splits skewed ones across tasks. String partition
        # columns have too low a cardinality to be worth clustering by: each task just writes one file per value.
        cluster_cols = [
            name
            for name, dtype in df.dtypes
            if name in self.partition_by and dtype != "string"
        ]
        if cluster_cols and self.key:
            df = df.withColumn(
                "_salt", F.pmod(F.xxhash64(*self.key), _WRITERS_PER_PARTITION)
            )
            cluster_cols.append("_salt")
        return df.hint("rebalance", *cluster_cols).drop("_salt")
