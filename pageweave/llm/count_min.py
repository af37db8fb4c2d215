"""A count-min sketch for detecting unique digests (Cormode and Muthukrishnan, 2005).

Counters saturate at two, which is enough to test uniqueness. The sketch never underestimates, so an
estimate of one guarantees that a digest is unique. Every counter of an inserted digest is at least
one, so the final sketch needs only one bit per counter.

The sketch is sized to the number of digests, so it detects the same fraction of unique digests at
any scale. All counters for a digest are in one stripe, which a single task aggregates from 8-byte
digest prefixes. A small sketch can be collected and broadcast. A large one stays distributed and is
queried on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pageweave.llm.arrays import pack_binary, runs, unpack_binary

DIGEST_BYTES = 16
# One odd multiplier per sketch row, taken from the SplitMix64 generator.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
ROWS = len(_MULTIPLIERS)
# Counters per digest in each row. At this ratio, about 1% of unique digests go undetected.
COUNTERS_PER_DIGEST = 4
MIN_STRIPES = 256
MAX_STRIPE_DIGESTS = 2**21
_KEY = np.dtype("<u8")


def _keys(digests: pa.Array) -> np.ndarray:
    """Return the first eight bytes of each digest, which determine its counters."""
    return unpack_binary(digests, _KEY)[0][:: DIGEST_BYTES // _KEY.itemsize]


@dataclass(frozen=True)
class CountMinSketch:
    """The layout of a sketch: the number of `stripes`, each with `width` counters per row."""

    stripes: int
    width: int

    @classmethod
    def sized_for(cls, n_digests: int) -> CountMinSketch:
        """Size a sketch for about `n_digests`. A bad estimate affects only the detection rate."""
        stripes = max(MIN_STRIPES, math.ceil(n_digests / MAX_STRIPE_DIGESTS))
        return cls(
            stripes,
            8 * max(1, math.ceil(COUNTERS_PER_DIGEST * n_digests / stripes / 8)),
        )

    @property
    def n_bytes(self) -> int:
        """The size in bytes of the bitmap returned by `gather`."""
        return self.stripes * ROWS * self.width // 8

    def _stripes_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * self.stripes >> 32).astype(np.int64)

    def _places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """For each sketch row, yield the index of each key's counter within its stripe."""
        for multiplier in _MULTIPLIERS:
            yield ((keys * multiplier >> 32) % self.width).astype(np.int64)

    def _increments(self, digests: pa.Array) -> pa.RecordBatch:
        """Group `keys` by `stripe`, emitting each at most twice to avoid skew from hot keys."""
        distinct_keys, counts = np.unique(_keys(digests), return_counts=True)
        keys = np.repeat(distinct_keys, np.minimum(counts, 2))
        stripes = self._stripes_of(keys)
        starts, sizes = runs(stripes)
        return pa.record_batch(
            {"stripe": stripes[starts], "keys": pack_binary(keys, sizes)}
        )

    def gather(self, digests_df: DataFrame) -> np.ndarray:
        """Build the sketch from the `digests` array column and collect its bitmap to the driver."""

        def emit_increments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (self._increments(batch["digests"].flatten()) for batch in batches)

        def aggregate_stripe(increments: pa.Table) -> pa.Table:
            rows = self._places(unpack_binary(increments["keys"], _KEY)[0])
            bits = np.packbits(
                [np.bincount(row, minlength=self.width) > 1 for row in rows]
            )
            return pa.table(
                {"stripe": increments["stripe"][:1], "bits": [bits.tobytes()]}
            )

        increments_df = digests_df.select("digests").mapInArrow(
            emit_increments, "stripe long, keys binary"
        )
        bitmaps = (
            increments_df.groupBy("stripe")
            .applyInArrow(aggregate_stripe, "stripe long, bits binary")
            .toArrow()
        )
        bits = np.zeros((self.stripes, ROWS, self.width // 8), np.uint8)
        bits[bitmaps["stripe"].to_numpy()] = unpack_binary(bitmaps["bits"])[0].reshape(
            -1, *bits.shape[1:]
        )
        return bits

    def proves_single(self, bits: np.ndarray, digests: pa.Array) -> np.ndarray:
        """Flag the `digests` with an estimated count of one in `bits`. All must have been inserted."""
        keys = _keys(digests)
        stripes = self._stripes_of(keys)
        counters = [
            1 + (bits[stripes, row, indices >> 3] >> (7 - indices % 8) & 1)
            for row, indices in enumerate(self._places(keys))
        ]
        return np.min(counters, axis=0) == 1

    def answers(self, digests_df: DataFrame) -> DataFrame:
        """Count the `digests` array column and return the candidate duplicate `keys` per `sheaf`.

        `sheaf` identifies a group of rows that fits in one task. The sketch is never collected.
        """

        def build_queries(group: pa.Table) -> pa.Table:
            queries = pa.table(
                self._increments(group["digests"].combine_chunks().flatten())
            )
            return queries.append_column(
                "sheaf", pa.repeat(group["sheaf"][0], len(queries))
            )

        def find_candidates(queries: pa.Table) -> pa.Table:
            keys = unpack_binary(queries["keys"], _KEY)[0]
            is_candidate = np.all(
                [np.bincount(row)[row] > 1 for row in self._places(keys)], axis=0
            )
            key_counts = pc.binary_length(queries["keys"]).to_numpy() // _KEY.itemsize
            group_ids = np.repeat(queries["sheaf"].to_numpy(), key_counts)[is_candidate]
            starts, sizes = runs(group_ids)
            return pa.table(
                {
                    "sheaf": group_ids[starts],
                    "keys": pack_binary(keys[is_candidate], sizes),
                }
            )

        queries_df = digests_df.groupBy("sheaf").applyInArrow(
            build_queries, "stripe long, keys binary, sheaf long"
        )
        return queries_df.groupBy("stripe").applyInArrow(
            find_candidates, "sheaf long, keys binary"
        )


def is_estimated_unique(candidates: pa.Table, digests: pa.Array) -> np.ndarray:
    """Flag a group's `digests` that are absent from its `CountMinSketch.answers` candidates."""
    return ~np.isin(
        _keys(digests), np.frombuffer(b"".join(candidates["keys"].to_pylist()), _KEY)
    )
