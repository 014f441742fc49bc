import numpy as np
import pyarrow as pa

from kindred.functions.batches import BLOCK_ROWS, feature_blocks


def test_large_batches_are_worked_on_in_blocks():
    x = np.arange(5 * BLOCK_ROWS, dtype=float).reshape(-1, 2)
    batch = pa.RecordBatch.from_pydict({"id": np.arange(len(x)), "features": list(x)})
    blocks = list(feature_blocks([batch.slice(0, 0), batch.slice(1)]))
    assert [len(b) for _, b in blocks] == [BLOCK_ROWS, BLOCK_ROWS, BLOCK_ROWS // 2 - 1]
    assert np.array_equal(np.concatenate([b for _, b in blocks]), x[1:])
    assert np.array_equal(np.concatenate([rows["id"].to_numpy() for rows, _ in blocks]), np.arange(1, len(x)))
