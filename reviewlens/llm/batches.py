"""Slices of text batches, so that a worker's memory follows neither batch nor row counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on together; a longer text is a slice of its own.
SLICE_BYTES = 4_000_000
#: The same for work that takes many bytes for each letter.
SMALL_SLICE_BYTES = 1_000_000


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The batch in order, in slices of at most ``most`` bytes or one text; nulls become empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(np.asarray(pc.binary_length(texts)))
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def by_slices(
    work: Callable[[pa.Array], pa.Array], batches: Iterator[pa.Array], kind: pa.DataType, most: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Applies a function of a text array to each batch, slice by slice."""
    for texts in batches:
        done = [work(part).cast(kind) for part in slices(texts, most)]
        yield pa.concat_arrays(done) if done else pa.array([], kind)
    pa.default_memory_pool().release_unused()  # a worker stays for later tasks
