"""Counts keyed by 64-bit hash, stored as sorted arrays in Arrow files that workers memory-map.

The leading bits of a hash select the shard file, and the next bits select a slot of a few entries. Only the
bits after those are stored as the key, which is found by binary search within the slot. Count rows are highly
repetitive, so they are dictionary-encoded. With 32-bit keys an entry takes six or seven bytes, and at most
two in 10**9 lookups collide and return another hash's counts.

Files on a shared mount are mapped in place. Files in remote storage, which must be accessible to PyArrow,
are first downloaded to the executor's local Spark directory. In both cases workers on the same host share
the pages, and the operating system decides how many stay resident.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem, copy_files
from pyspark import SparkFiles

from quayside.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    distinct_rows,
    is_run_start,
)

# A slot has up to 2 ** 3 entries on average.
_ENTRIES_PER_SLOT_BITS = 3

# Well below Linux's per-process limit on memory mappings.
_MAPPED_FILES = 32_768


@dataclass(frozen=True)
class HashArrays:
    """A table of `2 ** bits` immutable shard files under the fully qualified `address`, with `width` counts per hash.

    `stored_bits` is 32, or 64 to store full hashes.
    """

    address: str
    bits: int
    width: int
    stored_bits: int = 32

    def write(
        self,
        shard: int,
        parts: Iterable[tuple[np.ndarray, np.ndarray]],
        n_parts: int = 1,
    ) -> None:
        """Write one shard from (sorted hashes, counts) pairs covering `n_parts` equal hash ranges in ascending order.

        Data is written to a temporary file and renamed on completion, so retried or failed tasks are safe.
        """
        batch = pa.record_batch({"slot": self._slots_of(iter(parts), n_parts)})
        fs, path = _resolve_filesystem(self._file(shard))
        fs.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(temp_path, path)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return a row of float64 counts for each hash, or zeros if the hash is not found."""
        shards = (hashes >> (64 - self.bits)).astype(np.min_scalar_type(1 << self.bits))
        order = np.argsort(shards, kind="stable")
        shards = shards[order]
        suffixes = hashes[order] << self.bits
        counts = np.empty((len(hashes), self.width))
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(shards)), len(hashes)]
        ):
            file = _open_mapped_file(self._file(shards[start]))
            file.counts.take(
                file.codes_of(suffixes[start:end]), 0, counts[start:end], "clip"
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return counts.take(inverse_order, axis=0)

    def _slots_of(
        self, parts: Iterator[tuple[np.ndarray, np.ndarray]], n_parts: int
    ) -> pa.ListArray:
        """Build the slots, encoding one part at a time. Hashes are uniform, so the first part determines the slot count."""
        first_part = next(parts)
        key_dtype = np.dtype(f"uint{self.stored_bits}")
        slot_bits = max(
            (len(first_part[0]) * n_parts).bit_length() - _ENTRIES_PER_SLOT_BITS, 0
        )
        # Row 0 is all zeros and is the default for missing hashes.
        rows = np.zeros((1, self.width))
        slot_sizes = np.zeros(1 << slot_bits, np.int64)
        keys = []
        codes = []
        for hashes, counts in chain([first_part], parts):
            slots, new_keys = _slots_and_keys(hashes << self.bits, slot_bits, key_dtype)
            np.add.at(slot_sizes, slots, 1)
            n_existing = len(rows)
            rows, new_codes = distinct_rows(np.vstack((rows, counts)))
            keys.append(new_keys)
            codes.append(new_codes[n_existing:].astype(np.min_scalar_type(len(rows))))
        dictionary = pa.FixedSizeListArray.from_arrays(rows.ravel(), self.width)
        encoded = pa.DictionaryArray.from_arrays(np.concatenate(codes), dictionary)
        entries = pa.StructArray.from_arrays(
            [np.concatenate(keys), encoded], ["key", "counts"]
        )
        return to_list_array(entries, counts_to_offsets(slot_sizes))

    def _file(self, shard: int) -> str:
        return f"{self.address}/{shard}.arrow"


def _slots_and_keys(
    suffixes: np.ndarray, slot_bits: int, key_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    keys = (suffixes << slot_bits) >> (64 - 8 * key_dtype.itemsize)
    return (suffixes >> (64 - slot_bits)).view(np.int64), keys.astype(key_dtype)


class _MappedFile:
    def __init__(self, path: str):
        with pa.memory_map(path) as source:
            (slots,) = pa.ipc.open_file(source).get_batch(0).columns
        keys, encoded = slots.values.flatten()
        self.bounds = slots.offsets.to_numpy()
        self.keys = keys.to_numpy()
        self.codes = encoded.indices.to_numpy()
        self.counts = encoded.dictionary.values.to_numpy().reshape(
            len(encoded.dictionary), -1
        )
        self.slot_bits = len(slots).bit_length() - 1

    def codes_of(self, suffixes: np.ndarray) -> np.ndarray:
        """Find the `counts` row index for each hash (with shard bits shifted out) by vectorized binary search."""
        if not len(self.keys):
            return np.zeros(len(suffixes), np.int64)
        slots, keys = _slots_and_keys(suffixes, self.slot_bits, self.keys.dtype)
        low = self.bounds.take(slots).astype(np.int64)
        high = self.bounds[1:].take(slots).astype(np.int64) - 1
        for power in reversed(range(int((high - low).max()).bit_length())):
            probe = np.minimum(low + (1 << power), high)
            low = np.maximum(low, probe * (self.keys.take(probe) <= keys))
        return self.codes.take(low, mode="clip") * (
            (low <= high) & (self.keys.take(low, mode="clip") == keys)
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@lru_cache(maxsize=_MAPPED_FILES)
def _open_mapped_file(uri: str) -> _MappedFile:
    fs, path = _resolve_filesystem(uri)
    if not isinstance(fs, LocalFileSystem):
        path = fetch_to_local(
            fs,
            path,
            Path(
                SparkFiles.getRootDirectory(), uuid.uuid5(uuid.NAMESPACE_URL, uri).hex
            ),
        )
    return _MappedFile(path)


def fetch_to_local(fs: FileSystem, path: str, local_path: Path) -> str:
    """Download a remote file to `local_path`, unless another worker already has."""
    if not local_path.exists():
        temp_path = local_path.with_suffix(f".{uuid.uuid4().hex}")
        copy_files(
            path,
            str(temp_path),
            source_filesystem=fs,
            destination_filesystem=LocalFileSystem(),
        )
        temp_path.replace(local_path)
    return str(local_path)
