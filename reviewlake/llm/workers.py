"""What Python workers hold: objects that outlive a task, and batches cut to a bounded number of bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from reviewlake.shipping import ship_by_value

# Bytes of text that a worker turns into Python strings at a time.
SLICE_BYTES = 8 << 20
T = TypeVar("T")


def kept(shared: Broadcast, build: Callable[[dict], T]) -> T:
    """What `build` makes of the broadcast dictionary, made once for each worker.

    A worker keeps a broadcast value from one task to the next, so objects that are
    slow to make, and their caches, are stored in it.
    """
    if "built" not in shared.value:
        shared.value["built"] = build(shared.value)
    return shared.value["built"]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose `column` takes about `limit` bytes at most; a longer value is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, upto - at)
        at = upto


ship_by_value(__name__)
