"""NumPy and Arrow helpers for Python workers, which process text in batches rather than row by row."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20
_LANE_STEPS = 64


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        starts = run_start_indices((sizes.cumsum() - sizes) // max_bytes)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory indefinitely.
        pa.default_memory_pool().release_unused()


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive offsets as binary values, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into one list per parent index. The input must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine parallel arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of consecutive positions with equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def run_start_indices(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where ``run_start_mask`` is true."""
    return np.flatnonzero(run_start_mask(*keys))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def scan(
    step: Callable[..., np.ndarray], initial: np.ndarray, *inputs: np.ndarray
) -> np.ndarray:
    """Return all states of the recurrence ``state = step(state, *inputs)`` along the inputs' last axis.

    The sequence is split into contiguous lanes that are evaluated together with vectorized operations.
    A lane is recomputed whenever its assumed start state differs from the previous lane's end state,
    so the result matches a sequential loop. Recurrences with only short-range dependencies, such as
    those over words, converge in two or three passes.
    """
    length = inputs[0].shape[-1]
    n_lanes = length // _LANE_STEPS + 1

    def split_into_lanes(values: np.ndarray) -> np.ndarray:
        padded = np.zeros((*values.shape[:-1], n_lanes * _LANE_STEPS), values.dtype)
        padded[..., :length] = values
        return np.moveaxis(
            padded.reshape(*values.shape[:-1], n_lanes, _LANE_STEPS), -1, 0
        ).copy()

    lane_inputs = list(map(split_into_lanes, inputs))
    start_states = np.repeat(initial[..., None], n_lanes, axis=-1)
    states, stale_lanes = np.empty(
        (_LANE_STEPS, *start_states.shape), start_states.dtype
    ), slice(None)
    for _ in range(n_lanes):
        state = start_states[..., stale_lanes]
        for i in range(_LANE_STEPS):
            states[i][..., stale_lanes] = state = step(
                state, *(values[i][..., stale_lanes] for values in lane_inputs)
            )
        end_states = states[-1][..., :-1]
        mismatched = (
            np.flatnonzero(
                np.atleast_2d(start_states[..., 1:] != end_states).any(axis=0)
            )
            + 1
        )
        if not len(mismatched):
            break
        start_states[..., 1:], stale_lanes = end_states, (
            mismatched if 4 * len(mismatched) < n_lanes else slice(None)
        )
    return np.moveaxis(states, 0, -1).reshape(*initial.shape, -1)[..., :length]
