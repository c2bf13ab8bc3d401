"""Partitioned Parquet datasets with append, insert-if-absent and partial overwrite operations."""

import operator
import re
import secrets
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks import files
from tillworks.operators.joins import join_lookup
from tillworks.operators.partitioning import writing_by
from tillworks.operators.results import collect_at_most

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_PARTITIONS = 1_000_000
# Characters that Spark escapes as %XX in partition directory names.
ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _format_partition_dir(column: str, value: object) -> str:
    escaped = ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", "" if value is None else str(value)
    )
    return f"{column}={escaped or NULL_PARTITION}"


@dataclass(frozen=True)
class LakeTable:
    """A dataset at `path`, partitioned by `partition_by` and sorted by `sort_by` within each file.

    Set `few_folders` to skip the shuffle when writes touch so few partitions that every task can write a file to each.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    few_folders: bool = False

    def read(self) -> DataFrame:
        """Read all rows. The explicit schema prevents partition values like '0013' from being inferred as numbers."""
        return (
            self._read(self.path)
            if files.exists(self.spark, self.path)
            else self._read()
        )

    def is_new(self) -> bool:
        return not any(files.list_subfolders(self.spark, self.path))

    def read_folders_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that match `df` on whichever partition columns it contains.

        Partitions are read directly by path, which avoids listing any others.
        """
        present_columns = [name for name in self.partition_by if name in df.columns]
        levels = self.partition_by[: self.partition_by.index(present_columns[-1]) + 1]

        def build_glob(partition: Row) -> str:
            parts = (
                (
                    _format_partition_dir(name, partition[name])
                    if name in present_columns
                    else f"{name}=*"
                )
                for name in levels
            )
            return "/".join(parts).replace("}", r"\}")

        partitions = [] if self.is_new() else self._folders_of(df, present_columns)
        paths = files.find_matching_globs(
            self.spark, self.path, sorted(set(map(build_glob, partitions)))
        )
        return (
            files.read_parquet(self.spark, self.schema, *paths, basePath=self.path)
            if paths
            else self._read()
        )

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def add_missing(self, df: DataFrame, key: str) -> None:
        """Append rows whose `key` is not already in the target partitions. Existing files are not rewritten."""
        if not self.is_new():
            df = df.join(
                self.read_folders_of(df).select(key).distinct(), key, "left_anti"
            )
        self.append(df)

    def replace_folders(self, df: DataFrame, periods: DataFrame) -> None:
        """Overwrite the partitions of the given periods with `df`, leaving all others unchanged.

        The columns of `periods` are leading partition columns of numeric or date type. Spark's dynamic
        partition overwrite only replaces partitions that receive rows, so a period that loses a
        subpartition is overwritten separately to remove stale data. `df` is evaluated more than once.
        """
        if self.is_new():
            self.append(df)
            return
        existing_partitions = (
            self.read_folders_of(periods).select(*self.partition_by).distinct()
        )
        stale_partitions = existing_partitions.subtract(
            df.select(*self.partition_by).distinct()
        )
        remaining_df = df
        for period in self._folders_of(stale_partitions, periods.columns):
            in_period = reduce(
                operator.and_,
                (F.col(name).eqNullSafe(period[name]) for name in periods.columns),
            )
            self._write_period(df.where(in_period), period)
            remaining_df = remaining_df.where(~in_period)
        self._write(remaining_df)

    def replace_groups(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        groups: DataFrame | None = None,
        before_change: Callable[[DataFrame], None] | None = None,
        all_have_rows: bool = False,
    ) -> None:
        """Within each partition, replace the groups (such as days) present in `df` and retain the rest.

        `groups` optionally lists the groups to replace with their partition columns, including any that become empty.
        Set `all_have_rows` if no group becomes empty, to skip the check for emptied partitions.
        Only affected partitions are rewritten. Their new and retained rows are staged first, so an
        interrupted commit loses no data and can be completed by `recover`.
        `before_change` is called with all rows about to be inserted or deleted.
        """
        if self.is_new():
            if before_change:
                before_change(df)
            self.append(df)
            return
        self.recover()
        with files.staging_folder(self.spark, f"{self.path}/_staging") as staging_dir:
            new_df = self._stage(df, staging_dir)
            # Files in `ready` are moved in after the rewrite, so it must clear their partitions if no rows are retained.
            if (groups is None or all_have_rows) and not self.few_folders:
                files.write_bytes(self.spark, f"{staging_dir}/all_filled", b"")
            groups = new_df if groups is None else groups
            groups = groups.select(*self.partition_by, *group_by).distinct()
            # Materialize the groups so their size is known. If small, the retained rows need no shuffle.
            groups.write.parquet(f"{staging_dir}/groups")
            groups = files.read_parquet(
                self.spark, groups.schema, f"{staging_dir}/groups"
            )
            existing_df = self.read_folders_of(groups)
            join_lookup(existing_df, groups, groups.columns, "left_anti").write.parquet(
                f"{staging_dir}/kept"
            )
            if before_change:
                before_change(
                    new_df.unionByName(
                        join_lookup(existing_df, groups, groups.columns, "left_semi")
                    )
                )
            files.write_note(self.spark, f"{staging_dir}/state", {"pending": True})
            self._swap_in(staging_dir)

    def recover(self) -> None:
        """Complete any `replace_groups` call that was interrupted after all its rows were staged."""
        for staging_dir in files.list_subfolders(self.spark, f"{self.path}/_staging"):
            if files.read_metadata(self.spark, f"{staging_dir}/state") == {
                "pending": True
            }:
                self._swap_in(staging_dir)

    def _stage(self, df: DataFrame, staging_dir: str) -> DataFrame:
        """Stage the new rows. With `few_folders`, they are written only once, as files ready to move into the table."""
        if self.few_folders:
            staging_table = replace(self, path=f"{staging_dir}/ready")
            staging_table.append(df)
            return staging_table.read()
        df.write.parquet(f"{staging_dir}/new")
        return self._read(f"{staging_dir}/new")

    def _swap_in(self, staging_dir: str) -> None:
        # Never repeat a completed rewrite: it would delete any files already moved in from `ready`.
        if not files.exists(self.spark, f"{staging_dir}/rewritten"):
            self._rewrite_folders(staging_dir)
            files.write_bytes(self.spark, f"{staging_dir}/rewritten", b"")
        if files.exists(self.spark, f"{staging_dir}/ready"):
            files.add_parquet_files(self.spark, f"{staging_dir}/ready", self.path)
        files.write_note(self.spark, f"{staging_dir}/state", {"pending": False})

    def _rewrite_folders(self, staging_dir: str) -> None:
        df = self._read(
            *files.find_matching_globs(self.spark, staging_dir, ["new", "kept"])
        )
        columns = list(self.partition_by)
        empty_partitions = []
        if not files.exists(self.spark, f"{staging_dir}/all_filled"):
            empty_partitions_df = (
                self._read(f"{staging_dir}/groups")
                .select(columns)
                .subtract(df.select(columns).distinct())
            )
            empty_partitions = self._folders_of(empty_partitions_df, columns)
        self._write(df)
        for partition in empty_partitions:
            if files.exists(self.spark, self._period_path(partition)):
                self._write_period(df.limit(0), partition)

    def _folders_of(self, df: DataFrame, columns: Sequence[str]) -> list[Row]:
        """Collect the distinct partition values to the driver; writing `df` would have to list them anyway."""
        return collect_at_most(
            df.select(*columns).distinct(), MAX_PARTITIONS, "folders in one write"
        )

    def _period_path(self, period: Row) -> str:
        return "/".join(
            [
                self.path,
                *(
                    _format_partition_dir(name, value)
                    for name, value in period.asDict().items()
                ),
            ]
        )

    def _read(self, *paths: str) -> DataFrame:
        return files.read_parquet(self.spark, self.schema, *paths)

    @contextmanager
    def _arranged(
        self, df: DataFrame, partition_columns: Sequence[str]
    ) -> Iterator[DataFrame]:
        with writing_by(df, partition_columns, self.few_folders) as partitioned_df:
            yield (
                partitioned_df.sortWithinPartitions(*partition_columns, *self.sort_by)
                if self.sort_by
                else partitioned_df
            )

    def _write(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Write `df` to the table. Overwriting costs an extra rename per partition, so initial loads append."""
        with self._arranged(df, self.partition_by) as partitioned_df:
            writer = partitioned_df.write.option("partitionOverwriteMode", "dynamic")
            # With the default attempt ID, the commit would also publish files left behind by a killed write.
            writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
            writer.parquet(self.path, mode, list(self.partition_by))

    def _write_period(self, df: DataFrame, period: Row) -> None:
        partition_spec = period.asDict()
        subpartition_columns = list(self.partition_by[len(partition_spec) :])
        with self._arranged(
            df.drop(*partition_spec), subpartition_columns
        ) as partitioned_df:
            writer = partitioned_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(self._period_path(period), "overwrite", subpartition_columns)
