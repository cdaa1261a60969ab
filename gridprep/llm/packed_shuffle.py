"""Reduce-by-key for integer key-value pairs that are too numerous to shuffle as individual rows."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Target number of pairs a task reduces at once, and the maximum fan-out of a key range per shuffle.
BUCKET_PAIRS = 1 << 19
MOST_PARTS = 512

BUNDLE_SCHEMA = "bucket long, lane long, keys array<long>, values array<long>"

KeyValueArrays = tuple[np.ndarray, np.ndarray]


class PackedShuffle:
    """Shuffles key-value pairs in *bundles*: rows of arrays that each cover one key range.

    Keys must be uniformly distributed over [0, ``key_limit``). ``reduce_fn`` must return pairs with
    sorted, distinct keys. It runs at every step, so hot keys do not cause task skew. To keep the arrays
    large regardless of the bucket count, each shuffle splits a range into at most ``MOST_PARTS`` subranges.
    """

    def __init__(
        self,
        reduce_fn: Callable[[np.ndarray, np.ndarray], KeyValueArrays],
        key_limit: int,
        n_pairs: int,
        n_tasks: int,
    ):
        n_buckets = max(n_pairs // BUCKET_PAIRS, n_tasks, 2)
        n_shuffles = math.ceil(math.log(n_buckets, MOST_PARTS))
        fan_out = math.ceil(n_buckets ** (1 / n_shuffles))
        self.n_buckets = fan_out**n_shuffles
        self._reduce = reduce_fn
        self._width = (key_limit - 1) // self.n_buckets + 1
        self._lanes = [
            fan_out**remaining_steps for remaining_steps in reversed(range(n_shuffles))
        ]

    def bundle(self, keys: np.ndarray, values: np.ndarray, step: int = 0) -> pa.Table:
        """Reduce the pairs and pack them into ``BUNDLE_SCHEMA`` rows. Runs inside a task.

        Bundles for a key range spanning n buckets are salted across n ``lane`` values.
        """
        keys, values = self._reduce(keys, values)
        range_ids = keys // (self._width * self._lanes[step])
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        offsets = np.append(starts, len(keys)).astype(np.int32)
        lanes = np.bitwise_xor.reduceat(keys, starts) % self._lanes[step]
        list_arrays = (
            pa.ListArray.from_arrays(offsets, items) for items in (keys, values)
        )
        return pa.table(
            [range_ids[starts], lanes, *list_arrays],
            ["bucket", "lane", "keys", "values"],
        )

    def gather(
        self,
        bundles: DataFrame,
        finalize_fn: Callable[[np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run the shuffles and apply ``finalize_fn`` to each bucket's fully reduced pairs."""
        for step in range(1, len(self._lanes)):
            bundles = self._per_lane(
                bundles,
                lambda keys, values, step=step: self.bundle(keys, values, step),
                BUNDLE_SCHEMA,
            )
        return self._per_lane(
            bundles,
            lambda keys, values: finalize_fn(*self._reduce(keys, values)),
            schema,
        )

    @staticmethod
    def _per_lane(
        bundles: DataFrame,
        func: Callable[[np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        def unpack_and_apply(table: pa.Table) -> pa.Table:
            return func(
                *(
                    pc.list_flatten(table[name]).to_numpy()
                    for name in ("keys", "values")
                )
            )

        return bundles.groupBy("bucket", "lane").applyInArrow(unpack_and_apply, schema)
