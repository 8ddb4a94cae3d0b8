"""Utilities for splitting Arrow batches to bound per-task memory usage."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 << 20


def slice_by_bytes(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about ``SLICE_BYTES`` of text in ``column``.

    Larger values are not split.
    """
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(
            np.diff(cumulative_bytes // SLICE_BYTES, prepend=-1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end]


def chunk_by_key(
    batches: Batches, key: str, rows: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split rows sorted by ``key`` into numbered chunks, keeping each key in a single chunk.

    A chunk ends at the first key boundary after it reaches ``rows`` rows. It is streamed as
    ``(chunk_id, slice)`` pairs, so it does not need to fit in memory.
    """
    chunk_id, row_count, last_key = 0, 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = np.flatnonzero(
            np.concatenate(([keys[0] != last_key], keys[1:] != keys[:-1]))
        )
        start, last_key = 0, keys[-1]
        while (
            idx := np.searchsorted(boundaries, start + max(rows - row_count, 0))
        ) < len(boundaries):
            end = int(boundaries[idx])
            if end > start:
                yield chunk_id, batch[start:end]
            chunk_id, row_count, start = chunk_id + 1, 0, end
        yield chunk_id, batch[start:]
        row_count += len(batch) - start
