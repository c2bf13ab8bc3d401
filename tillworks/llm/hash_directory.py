"""The directory of an extendible hash index (Fagin et al., 1979), which maps keys to buckets."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillworks.llm.hashing import lengths_to_offsets

# The directory never has more than 2 ** MAX_DEPTH entries. Beyond that, buckets grow instead of splitting.
MAX_DEPTH = 22


class Bucket(NamedTuple):
    """Holds the keys whose first `depth` bits equal `prefix`. `generation` identifies the insert that last wrote it."""

    prefix: int
    depth: int
    generation: str | None = None

    def entries(self, global_depth: int) -> slice:
        """Return the directory entries that point to this bucket. `global_depth` must be at least its local depth."""
        return slice(
            self.prefix << (global_depth - self.depth),
            (self.prefix + 1) << (global_depth - self.depth),
        )


class Directory:
    """Maps the first `depth` bits of a key to a bucket id. Several entries may point to the same bucket."""

    def __init__(self, buckets: Sequence[Bucket]):
        self.buckets = list(buckets)
        self.depth = max(bucket.depth for bucket in buckets)
        self.entries = np.empty(1 << self.depth, np.int32)
        for bucket_id, bucket in enumerate(buckets):
            self.entries[bucket.entries(self.depth)] = bucket_id

    def _split(self, bucket_id: int) -> None:
        """Split a bucket on its next bit, doubling the directory if the local depth equals the global depth."""
        prefix, local_depth, _ = self.buckets[bucket_id]
        if local_depth == self.depth:
            self.entries, self.depth = np.repeat(self.entries, 2), local_depth + 1
        self.buckets[bucket_id] = Bucket(2 * prefix, local_depth + 1)
        self.buckets.append(Bucket(2 * prefix + 1, local_depth + 1))
        self.entries[self.buckets[-1].entries(self.depth)] = len(self.buckets) - 1

    def split_overfull(self, bytes_per_prefix: np.ndarray, capacity: int) -> list[int]:
        """Split buckets until each fits within `capacity` or reaches the prefix length of `bytes_per_prefix`.

        Returns the sorted ids of the buckets with a nonzero byte count. All other buckets are unchanged.
        """
        max_depth = len(bytes_per_prefix).bit_length() - 1
        offsets = lengths_to_offsets(bytes_per_prefix)
        pending_ids = list(range(len(self.buckets)))
        nonempty_ids = []
        while pending_ids:
            bucket_id = pending_ids.pop()
            span = self.buckets[bucket_id].entries(max_depth)
            bucket_bytes = offsets[span.stop] - offsets[span.start]
            if bucket_bytes > capacity and self.buckets[bucket_id].depth < max_depth:
                self._split(bucket_id)
                pending_ids += bucket_id, len(self.buckets) - 1
            elif bucket_bytes:
                nonempty_ids.append(bucket_id)
        return sorted(nonempty_ids)
