"""Feature vectors of Arrow batches as NumPy arrays, for maps over ``array<double>`` columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Rows that are worked on at once. A batch may hold ten times as many, and each step makes copies of their vectors.
BLOCK_ROWS = 1024


def feature_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of at most ``BLOCK_ROWS`` rows, each with its ``features`` as a (rows, dimensions) array.

    So a task's memory doesn't grow with the size of the batches.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            yield rows, rows["features"].flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
