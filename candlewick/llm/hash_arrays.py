"""A read-only index from 64-bit hashes to integer rows, stored as sorted arrays in shared files.

Each shard is an uncompressed Arrow file holding the sorted hashes of one range, plus a directory
of offsets to small cells of that range, so a lookup touches few pages. Rows of counts have low
cardinality, so they are dictionary-encoded: each hash stores a short code into a per-shard table.

If the folder is mounted on the executors, the files are memory-mapped so that all workers on a
machine share one copy of the pages in use. On other file systems, shards are read on demand.
"""

import os
import uuid
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from candlewick.llm.buffers import lengths_to_offsets, mix, run_starts
from candlewick.llm.packets import Records, assign_buckets, select

# Per-worker cache limits for memory-mapped shards and for shards read into memory.
_MAPPED_SHARDS = 4096
_READ_SHARDS = 8
_HASHES_PER_CELL = 24


def write_shard(folder: str, shard: int, hashes: np.ndarray, values: Records) -> None:
    """Write a shard to a temporary path and rename it, so task retries are idempotent."""
    order = np.argsort(hashes)
    _, codes = np.unique(mix(*values.values()), return_inverse=True)
    unique_indices = np.zeros(codes.max() + 1, np.int64)
    unique_indices[codes] = np.arange(len(codes))
    codes = codes.astype(np.min_scalar_type(codes.max()))
    hashes = hashes[order]
    codes = codes[order]
    unique_rows = select(values, unique_indices)
    directory = lengths_to_offsets(
        np.bincount(_get_cell_indices(hashes, hashes))
    ).astype(np.int32)
    arrays = {"hashes": hashes, "directory": directory, "codes": codes, **unique_rows}
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    fs, path = _resolve_shard_path(folder, shard)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    fs.move(temp_path, path)


@dataclass
class ShardedHashIndex:
    """A hash index over the shards in ``folder``. Those in ``absent`` are empty and have no file."""

    folder: str
    shards: int
    absent: list[int]
    columns: list[str]
    _open: dict[int, Records] = field(default_factory=dict, init=False, compare=False)

    def look_up(self, hashes: np.ndarray) -> tuple[Records, np.ndarray]:
        """Return one record per distinct hash, and the record index for each input hash.

        Each record has the value columns and ``slot``, a compact unique ID starting at 1. All
        fields are 0 for an unknown hash.
        """
        order = np.argsort(hashes)
        is_first = run_starts(hashes[order])
        unique_hashes = hashes[order[is_first]]
        records = {
            name: np.zeros(len(unique_hashes), np.int64)
            for name in ("slot", *self.columns)
        }
        shard_ids = assign_buckets(unique_hashes, self.shards)
        absent = set(self.absent)
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(shard_ids)), len(unique_hashes)]
        ):
            if (shard_id := int(shard_ids[start])) in absent:
                continue
            shard = self._shard(shard_id)
            keys = unique_hashes[start:end]
            positions = _search_shard(shard, keys)
            is_known = shard["hashes"][positions] == keys
            records["slot"][start:end] = (
                positions * self.shards + shard_id + 1
            ) * is_known
            codes = shard["codes"][positions].astype(np.intp)
            for name in self.columns:
                records[name][start:end] = shard[name][codes] * is_known
        inverse = np.empty(len(hashes), np.int64)
        inverse[order] = np.cumsum(is_first) - 1
        return records, inverse

    def __getstate__(self) -> dict:
        return {**vars(self), "_open": {}}

    def _shard(self, shard_id: int) -> Records:
        if shard_id not in self._open:
            fs, path = _resolve_shard_path(self.folder, shard_id)
            is_local = isinstance(fs, LocalFileSystem)
            if len(self._open) >= (_MAPPED_SHARDS if is_local else _READ_SHARDS):
                self._open.popitem()
            with (
                pa.memory_map(path) if is_local else fs.open_input_file(path)
            ) as source:
                batch = pa.ipc.open_file(source).get_batch(0)
            arrays = (column.values.to_numpy() for column in batch.columns)
            self._open[shard_id] = dict(zip(batch.schema.names, arrays))
        return self._open[shard_id]


def _get_cell_indices(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    width = int(hashes[-1] - hashes[0]) // (len(hashes) // _HASHES_PER_CELL + 2) + 1
    return ((keys - hashes[0]) // np.uint64(width)).view(np.int64)


def _search_shard(shard: Records, keys: np.ndarray) -> np.ndarray:
    """Return each key's position, if present, using a vectorised binary search of its cell."""
    hashes = shard["hashes"]
    directory = shard["directory"]
    cells = _get_cell_indices(hashes, keys)
    positions, ends = (
        directory.take(idx, mode="clip").astype(int) for idx in (cells, cells + 1)
    )
    for bit in reversed(range(int((ends - positions).max()).bit_length())):
        positions += (hashes.take(positions + 2**bit, mode="clip") <= keys) * 2**bit
    return np.minimum(positions, len(hashes) - 1)


def _resolve_shard_path(folder: str, shard: int) -> tuple[FileSystem, str]:
    location = f"{folder}/{shard:08d}.arrow"
    if urlparse(location).scheme:
        return FileSystem.from_uri(location)
    return LocalFileSystem(), os.path.abspath(location)
