"""A keyed Parquet table that a stream updates atomically, one micro-batch at a time."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks import files
from tillworks.operators.deduplicate import deduplicate
from tillworks.operators.joins import join_lookup
from tillworks.session import cached

MAX_BUCKETS = 4096
MAX_DELTAS = 32


class LiveTable:
    """Merge-on-read table at `path`, unique on `keys` and bucketed by `locality`, an integer SQL expression of them.

    Each batch writes only its changed rows, as a delta that readers merge with the base buckets. After
    MAX_DELTAS deltas, the next batch compacts them into the affected buckets, so choose `locality` to
    colocate rows that change together. Each bucket alternates writes between two directories (slots), and
    a manifest lists the active slots and deltas. Publishing the manifest commits the batch atomically, so
    an interrupted write leaves the table unchanged and a replay of a committed batch is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        locality: str = "0",
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._bucket = F.expr(f"pmod(coalesce({locality}, 0), {MAX_BUCKETS})")

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        manifest = self._note()
        return self._read(dict(manifest["slots"]), manifest["deltas"])

    def rows_like(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in `df`, reading only the matching buckets."""
        manifest = self._note()
        candidates = self._read(
            self._slots_touched_by(df, manifest), manifest["deltas"]
        )
        return join_lookup(candidates, df.select(self.keys), self.keys, "left_semi")

    def merge(
        self,
        batch_id: int,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert `changes` by applying `merge_fn` to their union with the stored rows that have the same keys.

        `merge_fn` must process each key independently and preserve stored rows that have no changes. It may drop a key.
        """
        manifest = self._note()
        if batch_id <= manifest["batch"]:
            return
        if manifest["slots"] and len(manifest["deltas"]) < MAX_DELTAS:
            self._write_delta(batch_id, changes, merge_fn)
            snapshot = {
                "slots": manifest["slots"],
                "deltas": [*manifest["deltas"], batch_id],
            }
        else:
            snapshot = {
                "slots": list(self._compact(manifest, changes, merge_fn).items()),
                "deltas": [],
            }
        table_metadata = {"schema": self.schema.toDDL(), "keys": self.keys}
        files.publish_note(
            self.spark,
            f"{self.path}/_current",
            {"batch": batch_id, **table_metadata, **snapshot},
        )

    def _note(self) -> dict:
        return {"batch": -1, "slots": [], "deltas": []} | files.read_latest_metadata(
            self.spark, f"{self.path}/_current"
        )

    def _delta_folder(self, batch_id: int) -> str:
        """Return a batch's delta directory. Directories are reused well after their previous delta is compacted."""
        return f"{self.path}/_deltas/{batch_id % (2 * MAX_DELTAS + 2)}"

    def _read_deltas(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema.toDDL()}, _batch bigint, _is_present boolean"
        return files.read_parquet(
            self.spark, schema, *map(self._delta_folder, batch_ids)
        )

    def _read(
        self, slots: Mapping[int, int], delta_batch_ids: Sequence[int]
    ) -> DataFrame:
        bucket_paths = [
            f"{self.path}/bucket={bucket}/slot={slot}" for bucket, slot in slots.items()
        ]
        compacted = files.read_parquet(self.spark, self.schema, *bucket_paths)
        if not delta_batch_ids:
            return compacted
        changed = deduplicate(
            self._read_deltas(delta_batch_ids), self.keys, [F.desc("_batch")]
        )
        unchanged = join_lookup(
            compacted, changed.select(self.keys), self.keys, "left_anti"
        )
        return unchanged.union(changed.where("_is_present").select(self.schema.names))

    def _write_delta(
        self,
        batch_id: int,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        merged = merge_fn(
            changes.unionByName(self.rows_like(changes), allowMissingColumns=True)
        )
        upserts = merged.select(*self.schema.names, F.lit(True).alias("_is_present"))
        tombstones = changes.select(*self.keys, F.lit(False).alias("_is_present"))
        delta = deduplicate(
            upserts.unionByName(tombstones, allowMissingColumns=True),
            self.keys,
            [F.desc("_is_present")],
        )
        delta.selectExpr("*", f"{batch_id}L AS _batch").write.parquet(
            self._delta_folder(batch_id), "overwrite"
        )

    def _buckets(self, df: DataFrame) -> list[int]:
        return [bucket for (bucket,) in df.select(self._bucket).distinct().collect()]

    def _slots_touched_by(self, df: DataFrame, manifest: dict) -> dict[int, int]:
        slots = dict(manifest["slots"])
        return (
            {bucket: slots[bucket] for bucket in self._buckets(df) if bucket in slots}
            if slots
            else {}
        )

    def _compact(
        self,
        manifest: dict,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> dict[int, int]:
        """Rewrite the buckets affected by the deltas and `changes`, and return the active slot of every bucket."""
        changed_keys = changes.select(self.keys).union(
            self._read_deltas(manifest["deltas"]).select(self.keys)
        )
        affected_slots = self._slots_touched_by(changed_keys, manifest)
        unioned = changes.unionByName(
            self._read(affected_slots, manifest["deltas"]), allowMissingColumns=True
        )
        with cached(merge_fn(unioned)) as merged:
            new_slots = {
                bucket: 1 - affected_slots.get(bucket, 1)
                for bucket in self._buckets(merged)
            }
            slot = (
                F.col("bucket")
                .isin([bucket for bucket in new_slots if new_slots[bucket] == 1])
                .cast("int")
            )
            bucketed = (
                merged.withColumn("bucket", self._bucket)
                .withColumn("slot", slot)
                .hint("rebalance", "bucket")
            )
            writer = bucketed.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, "overwrite", ["bucket", "slot"])
        return {
            bucket: slot
            for bucket, slot in manifest["slots"]
            if bucket not in affected_slots
        } | new_slots


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the live table at `path` as of its last committed batch. The writer may run in another application."""
    manifest = files.read_latest_metadata(spark, f"{path}/_current")
    if not manifest:
        raise FileNotFoundError(f"no stream has finished a batch at {path}")
    return LiveTable(spark, path, manifest["schema"], manifest["keys"]).read()
