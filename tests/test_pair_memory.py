"""Test Python worker memory usage when counting co-occurring pairs."""

import numpy as np
import pyarrow as pa

from decklens.operators import cooccurrence


def test_memory_stays_bounded_across_batches_with_same_items():
    rng = np.random.default_rng(2)
    items = np.arange(500).astype(str)
    allocated_bytes = []
    item_lists = [rng.choice(items, 20, replace=False).tolist() for _ in range(1000)]
    batch = pa.record_batch({"items": item_lists, "lists": np.ones(len(item_lists))})

    def iter_batches():
        for _ in range(12):
            yield batch
            allocated_bytes.append(pa.total_allocated_bytes())

    cells = pa.Table.from_batches(
        cooccurrence._aggregate_partition_cells(
            ["lists"], cooccurrence.BUFFER_CELLS, iter_batches()
        )
    )
    assert cells["lists"].to_numpy().sum() == 12 * 1000 * 20 * 21 // 2
    assert max(allocated_bytes) - allocated_bytes[0] < 100_000
