"""Track a run's completed steps so that a restart runs only the remaining ones."""

import logging
import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from tillworks import files

log = logging.getLogger(__name__)


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever a file under `path` does. Only file metadata is read."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count} files, {digest}"


class RunLog:
    """A run's completed steps, persisted as metadata at `path`.

    An unfinished run with the same `inputs` is resumed. If the previous run finished or the inputs
    have changed, all steps run again. Concurrent runs must not share a path.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: str):
        self._spark = spark
        self._path = path
        self._inputs = inputs
        previous_run = files.read_latest_metadata(spark, path)
        resumable = (
            previous_run
            and previous_run["inputs"] == inputs
            and not previous_run["finished"]
        )
        self._done: list[str] = previous_run["steps"] if resumable else []
        self._lock = threading.Lock()
        if previous_run and not resumable:
            self._save(finished=False)

    def step(self, name: str, action: Callable[[], Any]) -> None:
        """Run `action` unless this run has already completed the step."""
        if name in self._done:
            log.info("%s was finished before the restart", name)
            return
        action()
        with self._lock:
            self._done.append(name)
            self._save(finished=False)

    def finish(self) -> None:
        """Mark the run as finished so the next one starts from the beginning."""
        self._save(finished=True)

    def _save(self, finished: bool) -> None:
        state = {"inputs": self._inputs, "steps": self._done, "finished": finished}
        files.publish_note(self._spark, self._path, state)
