"""Vectorized NumPy helpers shared by operators that process text in batches: hashing, ranges and lookups."""

import numpy as np
import pyarrow as pa

# Odd multipliers for polynomial hashes modulo 2**64. The two bases give two independent hashes.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` in half the time by sorting the hashes with their indices packed into the low bits."""
    n_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> n_bits << n_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (packed & (1 << n_bits) - 1).view(np.int64)
    ties = np.flatnonzero((packed[1:] ^ packed[:-1]) >> n_bits == 0)
    is_sorted = np.all(hashes[order[ties]] <= hashes[order[ties + 1]])
    return order if is_sorted else order[np.argsort(hashes[order], kind="stable")]


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the inverse indices that reconstruct the input."""
    order = argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    inverse = np.empty(len(hashes), np.int64)
    run_starts = np.flatnonzero(is_run_start(sorted_hashes))
    inverse[order] = counts_to_parent_indices(np.diff(run_starts, append=len(hashes)))
    return sorted_hashes[run_starts], inverse


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows in order of first occurrence and the inverse indices that reconstruct the input."""
    width = matrix.shape[1]
    row_type = pa.binary(width * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    ).dictionary_encode()
    unique_rows = np.frombuffer(
        rows.dictionary.buffers()[1], matrix.dtype, width * len(rows.dictionary)
    )
    return unique_rows.reshape(-1, width), rows.indices.to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of `data`, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * BASE
    )
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_idx] - 1) // 8
    slice_idx = np.repeat(long_idx, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        uint64_view[starts[slice_idx] + offsets]
        & _LOW_BYTES[np.minimum(lengths[slice_idx] - offsets, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(tail_blocks + mix64(offsets)), counts_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes


def rolling_hashes(
    symbols: np.ndarray, starts: np.ndarray, widths: np.ndarray | int, base: int = BASE
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each window `symbols[start : start + width]`, in constant time per window."""
    powers = np.cumprod(np.full(len(symbols), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(symbols), pow(base, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )


class HashSet:
    """Sorted 64-bit hashes with a prefilter on their high bits that quickly rejects most missing keys."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        n_bits = min(len(sorted_hashes).bit_length() + 6, 24)
        self._shift = 64 - n_bits
        self._occupied = np.zeros(1 << n_bits, bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into `keys` and into the set for every matching pair of key and entry."""
        candidates = np.flatnonzero(
            self._occupied[(keys >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self.hashes, keys[candidates], "left")
        n_matches = np.searchsorted(self.hashes, keys[candidates], "right") - starts
        return np.repeat(candidates, n_matches), concat_ranges(starts, n_matches)
