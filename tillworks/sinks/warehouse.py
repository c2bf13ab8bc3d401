"""A dataset of catalog tables and views that never exposes partial writes to readers."""

import json
import logging
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks import files
from tillworks.functions.names import quoted, text_literal
from tillworks.operators.partitioning import writing_by
from tillworks.sinks.lake import LakeTable

log = logging.getLogger(__name__)

TABLE, VIEW = "table", "view"
OTHER_SLOT = {"odd": "even", "even": "odd"}

# Warehouses in different folders may register the same names in the shared catalog.
_catalog_lock = threading.RLock()


class Warehouse:
    """The tables and views of one dataset, stored in `<folder>/warehouse/<dataset>`.

    Writes to a table alternate between two Parquet directories (slots). Metadata records each name's current
    definition and is committed only after a write completes. As a result, an interrupted write leaves the previous
    data intact, a table can be rebuilt from itself, and a session with an empty catalog can re-register everything.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, dataset: str = "retail"
    ):
        self.spark = spark
        self.dataset = dataset
        self.folder = files.resolve_output_folder(spark, folder)
        self._location = f"{self.folder}/warehouse/{dataset}"
        self._opened: dict[str, DataFrame] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(dataset)} LOCATION {text_literal(self._location)}"
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        few_folders: bool = False,
    ) -> DataFrame:
        """Overwrite the table with `df` and return it. With few partitions, set `few_folders` to skip the shuffle."""
        slot = OTHER_SLOT[self._note(name).get("slot", "even")]
        with (
            writing_by(df, partition_by, few_folders)
            if partition_by
            else nullcontext(df)
        ) as output_df:
            writer = output_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(
                f"{self._path(name)}/{slot}", "overwrite", list(partition_by)
            )
        log.info("stored %s.%s", self.dataset, name)
        return self._change(
            name,
            kind=TABLE,
            slot=slot,
            schema=df.schema.json(),
            partition_by=list(partition_by),
        )

    @contextmanager
    def amending(self, name: str, few_folders: bool = False) -> Iterator[LakeTable]:
        """Yield a partitioned table as a `LakeTable`, so that individual partitions can be updated in place."""
        metadata = self._note(name)
        if metadata.get("kind") != TABLE or not metadata["partition_by"]:
            raise ValueError(f"{name} is no partitioned table")
        path = f"{self._path(name)}/{metadata['slot']}"
        lake_table = LakeTable(
            self.spark,
            path,
            _parse_schema(metadata),
            metadata["partition_by"],
            few_folders=few_folders,
        )
        lake_table.recover()
        yield lake_table
        self._register(name, metadata)

    def view(
        self, name: str, query: str, dependencies: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a view. `query` must reference the tables in `dependencies` by their `full_name`."""
        return self._change(name, kind=VIEW, query=query, reads=list(dependencies))

    def drop(self, name: str) -> None:
        """Drop a table or view for all subsequent readers. Its directories are reused if it is written again."""
        self._change(name, kind=None)

    def kind(self, name: str) -> str | None:
        """Return TABLE, VIEW, or None if `name` was dropped or never committed."""
        return self._note(name).get("kind")

    def table(self, name: str) -> DataFrame | None:
        """Return the current contents of a table or view, or None if `name` doesn't exist."""
        if name in self._opened:
            return self._opened[name]
        metadata = self._note(name)
        return self._register(name, metadata) if metadata.get("kind") else None

    def full_name(self, name: str) -> str:
        return f"{quoted(self.dataset)}.{quoted(name)}"

    def _path(self, name: str) -> str:
        if not (name.isascii() and name.replace("_", "").isalnum()):
            raise ValueError(
                f"a table's name may only hold letters, digits and underscores; got {name!r}"
            )
        return f"{self._location}/{name}"

    def _note(self, name: str) -> dict[str, Any]:
        return files.read_latest_metadata(self.spark, f"{self._path(name)}/_current")

    def _change(self, name: str, **changes: Any) -> DataFrame | None:
        metadata = self._note(name) | changes
        files.publish_note(self.spark, f"{self._path(name)}/_current", metadata)
        self._opened.pop(name, None)
        return self._register(name, metadata)

    def _listed_as(self, name: str) -> str | None:
        """Look up `name` in the catalog and return VIEW, the DDL that the table was registered with, or None."""
        if not self.spark.catalog.tableExists(self.full_name(name)):
            return None
        return (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(name)} ('layout')")
            .collect()[0]
            .value
        )

    def _register(self, name: str, metadata: dict[str, Any]) -> DataFrame | None:
        """Sync the catalog with `metadata`. An unpartitioned table with an unchanged schema stays available throughout."""
        full_name = self.full_name(name)
        kind = metadata["kind"]
        location = text_literal(f"{self._path(name)}/{metadata.get('slot')}")
        layout = _build_table_ddl(metadata) if kind == TABLE else kind
        with _catalog_lock:
            existing_layout = self._listed_as(name)
            if existing_layout and (
                existing_layout != layout or kind == TABLE and metadata["partition_by"]
            ):
                self.spark.sql(
                    f"DROP {VIEW if existing_layout == VIEW else TABLE} {full_name}"
                )
                existing_layout = None
            if kind is None:
                return None
            properties = f"TBLPROPERTIES (layout = {text_literal(layout)})"
            if kind == VIEW:
                for dependency in metadata["reads"]:
                    self._register(dependency, {"kind": None} | self._note(dependency))
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {full_name} {properties} AS {metadata['query']}"
                )
                return self.spark.table(full_name)
            if existing_layout:
                self.spark.sql(f"ALTER TABLE {full_name} SET LOCATION {location}")
            else:
                self.spark.sql(
                    f"CREATE TABLE {full_name} {layout} LOCATION {location} {properties}"
                )
            if metadata["partition_by"]:
                self.spark.catalog.recoverPartitions(full_name)
            self._opened[name] = self.spark.table(full_name)
            return self._opened[name]


def _parse_schema(metadata: dict[str, Any]) -> StructType:
    return StructType.fromJson(json.loads(metadata["schema"]))


def _build_table_ddl(metadata: dict[str, Any]) -> str:
    partition_cols = ", ".join(map(quoted, metadata["partition_by"]))
    return f"({_parse_schema(metadata).toNullable().toDDL()}) USING parquet" + (
        f" PARTITIONED BY ({partition_cols})" if partition_cols else ""
    )
