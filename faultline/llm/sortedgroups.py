"""Groups of rows in a stream of sorted Arrow batches.

Where a partition is sorted by its group columns, its groups can be read one
after the other with only one group in memory, and small groups cost little.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def group_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Positions where any of the integer key columns changes; 0 is always one."""
    changed = np.zeros(batch.num_rows, bool)
    changed[:1] = True
    for name in keys:
        values = batch.column(name).to_numpy(zero_copy_only=False)
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table per run of equal integer keys; runs may span batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = group_starts(batch, keys)
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            part = batch.slice(start, end - start)
            key = tuple(part.column(name)[0].as_py() for name in keys) if start == 0 else None
            if held and (start or key != last):
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
        last = tuple(held[-1].column(name)[0].as_py() for name in keys)
    if held:
        yield pa.Table.from_batches(held)
