"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    offsets = is_boundary.nonzero()[0]
    return offsets[:-1], offsets[1:] - offsets[:-1]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_first = np.ones(len(values), dtype=bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two index arrays, in ascending order."""
    packed = distinct(first.astype(np.int64) << 32 | second)
    return packed >> 32, packed & 0xFFFFFFFF


def lookup_indices(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``table``, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(table))
        .fill_null(-1)
        .to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ values >> np.uint64(30)) * MIX_A
    values = (values ^ values >> np.uint64(27)) * MIX_B
    return values ^ values >> np.uint64(31)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of ``values``, reading eight bytes at a time."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, dtype=np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))
    n_bytes = (ends - starts) * values.itemsize
    n_blocks = (n_bytes + 7) >> 3
    offsets = lengths_to_offsets(n_blocks)
    block_indices = concat_ranges(np.zeros_like(n_blocks), n_blocks)
    blocks = uint64_view[
        np.repeat(starts * values.itemsize, n_blocks) + 8 * block_indices
    ]
    blocks[offsets[1:] - 1] &= LOW_BYTE_MASKS[n_bytes - 8 * (n_blocks - 1)]
    totals = np.add.reduceat(
        mix64(blocks + (block_indices + 1).view(np.uint64) * GOLDEN), offsets[:-1]
    )
    return totals + n_bytes.astype(np.uint64)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position, zero-padding past the end."""
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= GOLDEN
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


def deduplicate_sequences(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flat values and lengths of the distinct sequences, and each input sequence's index among them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    lengths = pc.binary_length(encoded.dictionary).to_numpy() // values.itemsize
    deduplicated = np.frombuffer(
        encoded.dictionary.buffers()[2] or b"", dtype=values.dtype, count=lengths.sum()
    )
    return deduplicated, lengths, encoded.indices.to_numpy()
