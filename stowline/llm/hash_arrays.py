"""Read-only lookup tables from 64-bit hashes to integer rows, stored as sorted arrays that tasks memory-map.

A table is a directory with one Arrow file per shard. The data lives in the OS page cache, so it is shared by all
workers on a machine and never loaded onto a worker's heap.

Two techniques keep each entry at about seven bytes. First, the bucket index implies the leading bits of a hash, so
only the next 32 are stored; this gives about two false positives per billion lookups of missing hashes. Second, rows
have low cardinality and are dictionary-encoded, so an entry stores only a row index (Pauls and Klein, 2011).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles

from stowline.llm import batches

# A bucket holds 4 to 8 entries on average.
_BUCKET_SIZE_BITS = 3
# Stays well below the per-process mmap limit, even across the tables of a high-order model.
_MAX_MAPPED_SHARDS = 4096


class _Shard(NamedTuple):
    bucket_starts: np.ndarray
    keys: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class ShardedHashTable:
    """A table of ``width`` integers per hash. With ``whole_keys`` it stores all 64 bits and has no false positives."""

    system: pyarrow.fs.FileSystem
    folder: str
    shards: int
    width: int
    whole_keys: bool = False

    @property
    def is_mounted(self) -> bool:
        """Whether tasks can memory-map the files in place. If not, distribute the folder with ``addFile`` first."""
        return isinstance(self.system, pyarrow.fs.LocalFileSystem)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard ID of each hash."""
        return _downcast(hashes % np.uint64(self.shards))

    def write_shard(
        self, shard_id: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write sorted, distinct hashes and their values. The write is atomic, so task retries are safe."""
        bucket_bits = max(1, len(hashes).bit_length() - _BUCKET_SIZE_BITS)
        buckets, keys = self._split(hashes, bucket_bits)
        encoded_rows = pa.array(batches.hash_rows(columns)).dictionary_encode()
        row_numbers = encoded_rows.indices.to_numpy() + 1
        rows = np.zeros((len(encoded_rows.dictionary) + 1, self.width), np.int64)
        for column_index, column in enumerate(columns):
            rows[row_numbers, column_index] = column
        bucket_starts = batches.sizes_to_offsets(
            np.bincount(buckets, minlength=2**bucket_bits)
        )
        shard = _Shard(
            _downcast(bucket_starts),
            keys,
            _downcast(row_numbers),
            _downcast(rows.ravel()),
        )
        list_arrays = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in shard
        ]
        batch = pa.record_batch(list_arrays, list(_Shard._fields))

        self.system.create_dir(self.folder)
        temp_path = f"{self.folder}/_{uuid.uuid4().hex}"
        with self.system.open_output_stream(temp_path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)
        self.system.move(temp_path, self._path(shard_id))

    def look_up(self, hashes: np.ndarray, shard_cache: dict[int, _Shard]) -> np.ndarray:
        """Return the row for each hash, or zeros if it is missing. ``shard_cache`` holds the task's open shards."""
        shard_ids = self.shard_of(hashes)
        sort_indices = np.argsort(shard_ids, kind="stable")
        result = np.zeros((len(hashes), self.width), np.int64)
        for run in batches.runs(shard_ids[sort_indices]):
            indices = sort_indices[run]
            shard_id = int(shard_ids[indices[0]])
            if shard_id not in shard_cache:
                if len(shard_cache) >= _MAX_MAPPED_SHARDS:
                    shard_cache.popitem()
                shard_cache[shard_id] = self._map(shard_id)
            shard = shard_cache[shard_id]
            if len(shard.keys):
                result[indices] = shard.rows.reshape(-1, self.width).take(
                    self._search(shard, hashes[indices]), axis=0
                )
        return result

    def _search(self, shard: _Shard, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's row number by vectorized binary search in its bucket. Misses get row 0, all zeros."""
        buckets, keys = self._split(
            hashes, (len(shard.bucket_starts) - 1).bit_length() - 1
        )
        positions, ends = (
            shard.bucket_starts[buckets + offset].astype(np.int64) for offset in (0, 1)
        )
        for power in reversed(range(int((ends - positions).max()).bit_length())):
            probes = positions + 2**power
            positions += (
                (probes < ends) & (shard.keys.take(probes, mode="clip") <= keys)
            ) * 2**power
        is_match = (positions < ends) & (
            shard.keys.take(positions, mode="clip") == keys
        )
        return shard.row_numbers.take(positions, mode="clip") * is_match

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (
            hashes
            if self.whole_keys
            else (hashes >> (32 - bucket_bits)).astype(np.uint32)
        )
        return (hashes >> (64 - bucket_bits)).view(np.int64), keys

    def _map(self, shard_id: int) -> _Shard:
        path = self._path(shard_id)
        with pa.memory_map(
            path if self.is_mounted else SparkFiles.get("/".join(path.split("/")[-2:]))
        ) as file:
            return _Shard(
                *(
                    column.values.to_numpy()
                    for column in pa.ipc.open_file(file).get_batch(0).columns
                )
            )

    def _path(self, shard_id: int) -> str:
        return f"{self.folder}/{shard_id:06}.arrow"


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))
